"""Connected components of a graph, using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of edges
never grows, and the number of iterations is logarithmic in path length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.operators.skew import with_group_totals
from storelens.workspace import materialize, release


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
    return edges.select(F.inline(F.array(F.struct("node", "other"), reversed_edge)))


def _add_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add ``least``, the minimum ID among each node and its neighbours."""
    min_node = F.min(F.least("node", "other")).alias("least")
    return with_group_totals(edges, ["node"], [min_node], spread_by="other")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    larger_neighbours = _add_min_neighbour(_symmetrize_edges(edges)).filter(
        F.col("other") > F.col("node")
    )
    return larger_neighbours.select(
        F.col("other").alias("node"), F.col("least").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    source = F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(
        F.col("other")
    )
    return (
        _add_min_neighbour(edges)
        .select(source.alias("node"), F.col("least").alias("other"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has no other neighbour."""
    min_neighbour = F.min("other")
    max_neighbour = F.max("other")
    is_unconverged = (
        (min_neighbour < F.col("node")) & (min_neighbour != max_neighbour)
    ).alias("open_end")
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(is_unconverged)
        .filter("open_end")
        .isEmpty()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, the minimum reachable node ID.

    ``edges`` has the columns ``node`` and ``other``. Edge direction and duplicates are ignored.
    """
    edges = materialize(
        edges.select("node", "other").filter(F.col("node") != F.col("other"))
    )
    while True:
        previous_edges = edges
        edges = materialize(_small_star(_large_star(edges)))
        release(previous_edges)
        if _is_star_forest(edges):
            break
    members = F.explode(F.array("node", "other")).alias("node")
    return edges.select(members, F.col("other").alias("component")).distinct()

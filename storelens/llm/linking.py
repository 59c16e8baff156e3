"""Group near duplicates into connected components without materialising every matching pair.

Each task merges the edges it finds into a :class:`UnionFind` and emits one edge per member, so the
row count is linear in the size of a component regardless of its density.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.operators.components import connected_components
from storelens.operators.skew import lookup_join


class UnionFind:
    """Disjoint sets over ``range(size)``. ``roots`` maps each element to its set's minimum."""

    def __init__(self, size: int) -> None:
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing ``left[i]`` and ``right[i]`` for each ``i``."""
        while True:
            left, right = self.roots[left], self.roots[right]
            unmerged = left != right
            if not unmerged.any():
                return
            left, right = left[unmerged], right[unmerged]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents

    def link_where(
        self, left: np.ndarray, right: np.ndarray, adjacency: np.ndarray
    ) -> None:
        """Merge the sets containing ``left[i]`` and ``right[j]`` where ``adjacency[i, j]`` is true.

        Each pass takes one pair per row and column to avoid expanding a dense matrix into an edge list.
        """
        while (
            unmerged := adjacency & (self.roots[left, None] != self.roots[right])
        ).any():
            rows = np.flatnonzero(unmerged.any(1))
            columns = np.flatnonzero(unmerged.any(0))
            self.link(left[rows], right[unmerged.argmax(1)[rows]])
            self.link(left[unmerged.argmax(0)[columns]], right[columns])


def with_component_leader(
    nodes_df: DataFrame, edges_df: DataFrame, order_col: str
) -> DataFrame:
    """Add ``leader``, the minimum value of ``order_col`` in each node's connected component.

    ``nodes_df`` has one row per ``node``, and ``edges_df`` has the columns ``node`` and ``other``.
    """
    components_df = connected_components(edges_df).join(
        nodes_df.select("node", order_col), "node"
    )
    leaders_df = components_df.groupBy("component").agg(
        F.min(order_col).alias("leader")
    )
    node_leaders_df = lookup_join(components_df, leaders_df, ["component"]).select(
        "node", "leader"
    )
    return nodes_df.join(node_leaders_df, "node", "left").withColumn(
        "leader", F.coalesce("leader", order_col)
    )

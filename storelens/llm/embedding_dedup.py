"""Find near-duplicate embeddings using exact, tiled cosine similarity with PCA-based pruning.

Rotating unit vectors onto their principal axes preserves cosine similarity and concentrates most of
it in the leading coordinates, so tiles are compared on those first. The remaining coordinates add at
most the product of their norms, so a comparison exits early once this upper bound rules out a match.

Tiles are range partitions on the first coordinate, and a vector is compared only with tiles close
enough to contain a match. Savings depend on the data: isotropic vectors need nearly all tile pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm import arrays
from storelens.llm.batches import annotate, named, slice_batches
from storelens.llm.linking import UnionFind, with_component_leader
from storelens.operators.skew import lookup_join
from storelens.session import get_parallelism
from storelens.workspace import materialize, release

# The rotation matrix is sent to every task, so higher-dimensional vectors are compared unrotated.
MAX_ROTATED_DIMS = 4096

# Cumulative explained variance ratios at which to check the upper bound.
_PRUNING_CUTOFFS = (0.5, 0.75, 0.9)
# Rows and columns per block in the matrix multiplication, sized to fit in a CPU core's cache.
_BLOCK_SIZE = 512
# Allows for rounding error in the single-precision bounds. The final check uses double precision.
_BOUND_TOLERANCE = 1e-3


@dataclass(frozen=True)
class _PrincipalAxes:
    """Principal axes (as columns) and their variances for vectors of the most common dimension."""

    rotation: np.ndarray
    variances: np.ndarray

    def rotate(
        self, vectors: np.ndarray, n_components: int | None = None
    ) -> np.ndarray:
        """Normalise, rotate and return the leading coordinates. Skip rotation if dimensions differ."""
        normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        dims_match = vectors.shape[1] == len(self.variances)
        return (
            normalized @ self.rotation[:, :n_components]
            if dims_match
            else normalized[:, :n_components]
        )

    def stops(self, dims: int) -> list[int]:
        """Return the coordinate prefix lengths at which to check the upper bound."""
        cum_variance = np.cumsum(
            self.variances if dims == len(self.variances) else np.ones(dims)
        )
        return np.unique(
            np.searchsorted(
                cum_variance, np.multiply(_PRUNING_CUTOFFS, cum_variance[-1])
            )
            + 1
        ).tolist()


def _stack_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension and yield each group's row indices and float64 matrix.

    Each vector is scaled by a power of two (an exact operation) so its norm cannot overflow.
    """
    lengths = pc.list_value_length(vectors).to_numpy()
    for dims in np.unique(lengths):
        rows = np.flatnonzero(lengths == dims)
        matrix = (
            vectors.take(rows).flatten().to_numpy().astype(np.float64).reshape(-1, dims)
        )
        yield rows, np.ldexp(matrix, -np.frexp(np.abs(matrix).max(1, keepdims=True))[1])


def _fit_principal_axes(nodes_df: DataFrame, dims: int) -> _PrincipalAxes:
    """Fit principal axes from the second moments of all vectors with ``dims`` dimensions."""

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims, dims))
        for batch in slice_batches(batches):
            for _, matrix in _stack_by_dimension(batch.column(0)):
                normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
                total += normalized.T @ normalized
        yield pa.record_batch({"cell": np.arange(total.size), "moment": total.ravel()})

    if dims > MAX_ROTATED_DIMS:
        return _PrincipalAxes(np.empty((0, 0)), np.empty(0))
    vectors_df = nodes_df.filter(F.size("vector") == dims).select("vector")
    partial_sums_df = vectors_df.mapInArrow(sum_moments, "cell bigint, moment double")
    moments = (
        partial_sums_df.groupBy("cell").agg(F.sum("moment").alias("moment")).toArrow()
    )
    matrix = moments.sort_by("cell")["moment"].to_numpy().reshape(dims, dims)
    variances, rotation = np.linalg.eigh(matrix)
    return _PrincipalAxes(rotation[:, ::-1].copy(), variances[::-1].clip(0))


@dataclass(frozen=True)
class _VectorBlock:
    """A block of a tile's vectors, unrotated and rotated, with residual norms at each cutoff."""

    rows: np.ndarray
    exact: np.ndarray
    rotated: np.ndarray
    residuals: np.ndarray


def _build_vector_blocks(
    rows: np.ndarray, matrix: np.ndarray, axes: _PrincipalAxes
) -> list[_VectorBlock]:
    blocks, cutoffs = [], axes.stops(matrix.shape[1])
    for start in range(0, len(rows), _BLOCK_SIZE):
        exact = matrix[start : start + _BLOCK_SIZE]
        rotated = axes.rotate(exact).astype(np.float32)
        residuals = np.array(
            [np.linalg.norm(rotated[:, cutoff:], axis=1) for cutoff in cutoffs]
        )
        blocks.append(
            _VectorBlock(rows[start : start + _BLOCK_SIZE], exact, rotated, residuals)
        )
    return blocks


def _find_similar_rows(
    left: _VectorBlock, right: _VectorBlock, cutoffs: list[int], threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each block's unpruned rows and a mask of the pairs that meet the threshold."""
    left_idx = np.arange(len(left.rows))
    right_idx = np.arange(len(right.rows))
    dot_products = None
    for step, (start, stop) in enumerate(zip([0, *cutoffs], cutoffs)):
        increment = (
            left.rotated[left_idx, start:stop] @ right.rotated[right_idx, start:stop].T
        )
        dot_products = increment if dot_products is None else dot_products + increment
        upper_bounds = np.outer(
            left.residuals[step, left_idx], right.residuals[step, right_idx]
        )
        upper_bounds += dot_products
        is_candidate = upper_bounds >= threshold - _BOUND_TOLERANCE
        left_mask = is_candidate.any(1)
        right_mask = is_candidate.any(0)
        left_idx = left_idx[left_mask]
        right_idx = right_idx[right_mask]
        if not len(left_idx):
            return left_idx, right_idx, np.empty((0, 0), bool)
        dot_products = dot_products.compress(left_mask, 0).compress(right_mask, 1)
    left_vectors = left.exact[left_idx]
    right_vectors = right.exact[right_idx]
    norms = np.sqrt(
        np.outer(np.square(left_vectors).sum(1), np.square(right_vectors).sum(1))
    )
    return (
        left.rows[left_idx],
        right.rows[right_idx],
        left_vectors @ right_vectors.T / norms >= threshold,
    )


def _compare_tiles(
    axes: _PrincipalAxes, threshold: float, gap: int, tiles: pa.Table
) -> pa.Table:
    """Compare two tiles and return each linked node's link count and union-find root (``other``)."""
    nodes, copies, is_upper = (
        tiles[name].to_numpy() for name in ("node", "copies", "is_upper")
    )
    n_links = np.zeros(len(nodes), np.int64)
    union_find = UnionFind(len(nodes))
    for rows, matrix in _stack_by_dimension(tiles["vector"].combine_chunks()):
        cutoffs = axes.stops(matrix.shape[1])
        upper_mask = is_upper[rows]
        lower_blocks = _build_vector_blocks(
            rows[~upper_mask], matrix[~upper_mask], axes
        )
        upper_blocks = _build_vector_blocks(rows[upper_mask], matrix[upper_mask], axes)
        for idx, left in enumerate(lower_blocks):
            for right in upper_blocks if gap else lower_blocks[idx:]:
                left_rows, right_rows, is_linked = _find_similar_rows(
                    left, right, cutoffs, threshold
                )
                if left is right:
                    is_linked &= left_rows[:, None] < right_rows
                n_links[left_rows] += is_linked @ copies[right_rows]
                n_links[right_rows] += np.einsum(
                    "i,ij->j", copies[left_rows], is_linked
                )
                union_find.link_where(left_rows, right_rows, is_linked)
    links = pa.table(
        {"node": nodes, "other": nodes[union_find.roots], "n_links": n_links}
    )
    return links.filter(n_links > 0)


def _project_vectors(axes: _PrincipalAxes, vectors: pa.Array) -> pa.Array:
    """Project vectors to 1D, keeping similar vectors close and different dimensions far apart."""
    positions = np.zeros(len(vectors))
    for rows, matrix in _stack_by_dimension(vectors):
        positions[rows] = axes.rotate(matrix, 1)[:, 0] + 5 * matrix.shape[1]
    return pa.array(positions)


def _assign_tiles(
    nodes_df: DataFrame, axes: _PrincipalAxes, threshold: float, n_tiles: int
) -> tuple[DataFrame, int]:
    """Add each vector's ``tile`` and the number of tiles to search ``below`` and ``above`` it.

    Also return the maximum index gap between two tiles that may contain a matching pair.
    """
    # Add a small jitter so quantiles can split any number of vectors with the same projection.
    jitter = F.pmod(F.xxhash64("node"), 1 << 30) * (_BOUND_TOLERANCE / (1 << 31))
    projected_df = annotate(
        nodes_df,
        [F.col("vector")],
        partial(_project_vectors, axes),
        "at",
        "double",
        ["node"],
    )
    quantiles = [tile / n_tiles for tile in range(1, n_tiles)]
    positions_df = projected_df.select((F.col("at") + jitter).alias("at"))
    boundaries = np.array(
        positions_df.approxQuantile("at", quantiles, 0.05 / n_tiles)
        if quantiles
        else []
    )
    radius = math.sqrt(2 - 2 * threshold) + _BOUND_TOLERANCE

    def get_tile_ranges(vectors: pa.Array, jitters: pa.Array) -> pa.Array:
        positions = _project_vectors(axes, vectors).to_numpy() + jitters.to_numpy()
        first, assigned, last = (
            np.searchsorted(boundaries, positions + delta)
            for delta in (-radius, 0, radius)
        )
        return arrays.struct_array(
            tile=assigned, below=assigned - first, above=last - assigned
        )

    inputs = [F.col("vector"), jitter]
    schema = "struct<tile: int, below: int, above: int>"
    tiled_df = annotate(
        nodes_df, inputs, get_tile_ranges, "tiles", schema, ["node", "copies", "vector"]
    )
    gaps = np.searchsorted(boundaries, boundaries + radius, "right") - np.arange(
        len(boundaries)
    )
    return tiled_df.select("node", "copies", "vector", "tiles.*"), int(
        gaps.max(initial=0)
    )


def _links(
    nodes_df: DataFrame, threshold: float, tile_values: int, wave: int
) -> DataFrame:
    """Return ``(node, other, n_links)`` rows. Summing ``n_links`` per node gives its link count."""
    schema = "node bigint, other bigint, n_links bigint"
    links_df = nodes_df.sparkSession.createDataFrame([], schema).limit(0)
    n_values, dims = nodes_df.agg(
        F.sum(F.size("vector")), F.mode(F.size("vector"), True)
    ).first()
    if not n_values:
        return links_df
    # Larger tiles reduce shuffle volume, but there should be a tile pair for every task.
    min_tiles = min(
        math.sqrt(2 * get_parallelism(nodes_df.sparkSession)),
        n_values / (2 * _BLOCK_SIZE * dims),
    )
    axes = _fit_principal_axes(nodes_df, dims)
    materialized_dfs = []
    tiled_df, max_gap = _assign_tiles(
        nodes_df, axes, threshold, math.ceil(max(n_values / tile_values, min_tiles))
    )

    def compare_tile_pair(key: tuple[pa.Scalar, ...], tiles: pa.Table) -> pa.Table:
        return _compare_tiles(axes, threshold, key[1].as_py(), tiles.sort_by("node"))

    for first_gap in range(0, max_gap + 1, wave):
        gaps = range(first_gap, min(first_gap + wave, max_gap + 1))
        steps = F.lit(sorted({*gaps, *(-gap for gap in gaps)}))
        step = F.col("step")
        exploded_df = tiled_df.withColumn("step", F.explode(steps))
        pairs_df = exploded_df.filter(
            step.between(-F.col("below"), F.col("above"))
        ).select(
            (F.col("tile") + F.least(step, F.lit(0))).alias("lower_tile"),
            F.abs(step).alias("gap"),
            (step < 0).alias("is_upper"),
            "node",
            "copies",
            "vector",
        )
        combined_df = (
            pairs_df.groupBy("lower_tile", "gap")
            .applyInArrow(compare_tile_pair, schema)
            .union(links_df)
        )
        links_df = materialize(
            combined_df.groupBy("node", "other").agg(F.sum("n_links").alias("n_links"))
        )
        release(*materialized_dfs)
        materialized_dfs = [links_df]
    return links_df


def _is_valid_vector(vector: Column) -> Column:
    all_finite = F.forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return all_finite & F.exists(vector, lambda value: value != 0)


def embedding_groups(
    vectors: DataFrame,
    threshold: float = 0.9,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    tile_values: int = 1 << 22,
    wave: int = 8,
) -> DataFrame:
    """Cluster near-duplicates, returning each row's id, ``n_links``, ``component_id`` and ``kept``.

    Rows are linked if their double-precision cosine similarity is at least ``threshold``.
    ``component_id`` is the minimum id in the connected component, and the row with that id is kept.
    Identical vectors are compared only once, but every copy counts as a link, including duplicate rows.

    Vectors that are null, empty or all zero, or contain a null or non-finite value, have no links.
    Only vectors of the same dimension can be linked. A row with a null id is kept only if every id
    in its component is null. Other columns are ignored.

    ``tile_values`` is the approximate maximum number of scalar values per tile. Each shuffle
    replicates a vector to at most ``wave`` tiles on each side. Neither setting affects the result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be a cosine, from -1 to 1")
    vector = F.col("vector")
    digest = F.struct(
        F.xxhash64(vector).alias("a"), F.xxhash64(F.size(vector), vector).alias("b")
    )
    df = vectors.select(named(id_col).alias("id"), named(vector_col).alias("vector"))
    distinct_df = (
        df.filter(_is_valid_vector(vector))
        .groupBy("vector")
        .agg(F.min("id").alias("least_id"), F.count("*").alias("copies"))
    )
    nodes_df = materialize(
        distinct_df.withColumns(
            {"digest": digest, "node": F.monotonically_increasing_id()}
        )
    )
    links_df = _links(nodes_df, threshold, tile_values, wave)
    degrees_df = links_df.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    n_links = F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1
    components_df = (
        with_component_leader(nodes_df, links_df, "least_id")
        .join(degrees_df, "node", "left")
        .select("digest", "leader", n_links.alias("n_links"))
    )
    members_df = df.select(
        "id", F.when(_is_valid_vector(vector), digest).alias("digest")
    )
    component_id = F.coalesce("leader", "id")
    return lookup_join(members_df, components_df, ["digest"], "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )

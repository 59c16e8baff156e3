"""Approximate cosine nearest-neighbour search over sparse vectors, with a quality guarantee.

An item's *head* is its top-weighted features among those shared with another item. Items are
bucketed into *cells*, one per head feature and one per prefix of the head, and are compared only
with each cell's *leaders*, its best-fitting members. This keeps the number of comparisons per item
fixed, regardless of cell size.

Each item also gets a ``ceiling``: an upper bound on its cosine similarity to any unscored item.
The search stops once these bounds guarantee the requested quality. Until then it increases the
search width, but only for items whose own bound does not yet meet the target.

Vectors are stored and shuffled as *blocks* of many features, since one row per pair and feature
would dominate the cost. Most vectors fit in one block; larger ones are split by feature hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.operators.ranking import top_per_group
from storelens.operators.skew import lookup_join, lookup_join_by_frequency
from storelens.session import get_parallelism
from storelens.workspace import materialize, materialize_with_metrics, release

_FIRST_WIDTH, _WIDENING = 8, 4
_ROUNDING = 1e-12
_FEATURES_PER_BLOCK = 512
_WEIGHTS_PER_TASK = 1_000_000


def _squared_weight() -> Column:
    return F.col("weight") * F.col("weight")


def _build_shared_feature_vectors(weights: DataFrame) -> DataFrame:
    """Build vectors of hashed features, dropping features that occur in only one item.

    Each row is one ``block`` of an item's ``blocks``. Its ``weights`` are unnormalized, ``norm`` is
    the full vector's L2 norm, and ``mass`` is the block's fraction of the squared norm.
    """
    positive_weights = weights.filter(F.col("weight") > 0).withColumn(
        "feature", F.xxhash64("feature")
    )
    materialized, (n_weights,) = materialize_with_metrics(
        positive_weights, F.count("*")
    )
    shared_features = materialize(
        materialized.groupBy("feature").count().filter(F.col("count") > 1)
    )
    n_partitions = max(
        get_parallelism(weights.sparkSession), n_weights // _WEIGHTS_PER_TASK
    )
    item_window = Window.partitionBy("item")
    # Block counts are powers of two, so a larger vector's blocks subdivide those of a smaller one.
    log2_blocks = F.ceil(
        F.log2(F.ceil(F.count("*").over(item_window) / _FEATURES_PER_BLOCK))
    )
    vector_stats = {
        "norm": F.sqrt(F.sum(_squared_weight()).over(item_window)),
        "blocks": F.pow(2, log2_blocks).cast("long"),
    }
    entries = F.sort_array(
        F.collect_list(F.struct("feature", F.col("weight").cast("double")))
    )
    normalized = F.col("weight") / F.col("norm")
    vectors = materialize(
        lookup_join_by_frequency(
            materialized, shared_features, "feature", "count", "left"
        )
        .select(
            "item", F.col("count").isNotNull().alias("is_shared"), "feature", "weight"
        )
        .repartition(n_partitions, "item")
        # A deterministic summation order gives equal vectors identical norms, so they tie exactly.
        .sortWithinPartitions("item", "weight")
        .withColumns(vector_stats)
        .filter("is_shared")
        .groupBy("item", "norm", "blocks", F.pmod("feature", "blocks").alias("block"))
        .agg(
            F.map_from_entries(entries).alias("weights"),
            F.sum(normalized * normalized).alias("mass"),
        )
    )
    release(materialized, shared_features)
    return vectors


def _split_blocks(vectors: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
    """Explode each block into its top ``width`` features and the rest, with normalized weights."""

    def to_sort_key(entry: Column) -> Column:
        negated_weight = -entry["value"] / F.col("norm")
        return F.struct(
            negated_weight.alias("lightness"), entry["key"].alias("feature")
        )

    def explode_slice(start: int, length: Column | int) -> DataFrame:
        entries = F.sort_array(F.transform(F.map_entries("weights"), to_sort_key))
        exploded = vectors.select("item", F.inline(F.slice(entries, start, length)))
        return exploded.select("item", "feature", (-F.col("lightness")).alias("weight"))

    return explode_slice(1, width), explode_slice(width + 1, F.size("weights"))


def _hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join, to avoid sorting the wide rows on the other side.

    Broadcasting is avoided because materialized map columns expand to many times their stored size.
    """
    return df.hint("shuffle_hash")


def _top_k_pairs(pairs: DataFrame, k: int) -> DataFrame:
    return top_per_group(pairs, ["item"], [F.desc("similarity"), F.asc("other")], k)


def _assign_cells(heads: DataFrame) -> DataFrame:
    """Assign items to cells. ``fit`` is the fraction of the item's squared norm in the cell."""
    prefix_window = Window.partitionBy("item").orderBy("place")
    feature_cell = F.struct(
        F.col("feature").alias("cell"), _squared_weight().alias("fit")
    )
    prefix_cols = {
        "cell": F.bit_xor("feature").over(prefix_window),
        "fit": F.sum(_squared_weight()).over(prefix_window),
    }
    cells = F.array_distinct(F.array(feature_cell, F.struct("cell", "fit")))
    return heads.withColumns(prefix_cols).select("item", F.inline(cells))


def _dot_product(left: str, right: str) -> Column:
    products = F.map_values(
        F.map_zip_with(left, right, lambda _, a, b: F.zeroifnull(a * b))
    )
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def _generate_candidate_pairs(
    queries: DataFrame, heads: DataFrame, leaders: DataFrame
) -> DataFrame:
    """Pair each query item with its cells' leaders (``other``), scored by head ``similarity``."""
    query_cells = _assign_cells(heads.join(queries, "item", "left_semi"))
    head_map = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("feature", "weight")))
    )
    head_vectors = _hint_shuffle_hash(heads.groupBy("item").agg(head_map.alias("head")))
    leader_heads = leaders.join(head_vectors.toDF("other", "other_head"), "other")
    joined = lookup_join(
        query_cells.join(head_vectors, "item"),
        _hint_shuffle_hash(leader_heads),
        ["cell"],
    )
    return joined.select(
        "item", "other", _dot_product("head", "other_head").alias("similarity")
    )


def _compute_error_bounds(
    vectors: DataFrame,
    heads: DataFrame,
    leaders: DataFrame,
    width: int,
    max_norm: float,
) -> DataFrame:
    """Bound, per item, how far a true cosine similarity can exceed its head-only estimate.

    A feature's ``cap`` bounds its weight in any item that is not a leader of that feature's cell.
    The residual is bounded by its norm times ``max_norm``, the largest norm of any vector.
    """
    leader_features = leaders.select(
        F.col("other").alias("item"), F.col("cell").alias("feature")
    )
    top_features, tail_features = _split_blocks(vectors, width)
    non_leaders = top_features.join(
        leader_features, ["item", "feature"], "left_anti"
    ).unionByName(tail_features)
    caps = non_leaders.groupBy("feature").agg(F.max("weight").alias("cap"))
    heads_by_item = lookup_join(heads, caps, ["feature"], "left").groupBy("item")
    head_stats = heads_by_item.agg(
        F.sum(_squared_weight()).alias("head"),
        F.zeroifnull(F.sum(F.when(F.col("cap").isNull(), _squared_weight()))).alias(
            "closed"
        ),
        F.zeroifnull(F.sum(F.col("weight") * F.col("cap"))).alias("capped"),
    )
    totals = vectors.groupBy("item").agg(F.sum("mass").alias("total"))

    def residual_bound(mass: Column) -> Column:
        return max_norm * F.sqrt(
            F.greatest(F.col("total") - mass - _ROUNDING, F.lit(0.0))
        )

    error_bound = F.least(
        F.col("capped") + residual_bound(F.col("head")), residual_bound(F.col("closed"))
    )
    max_similarity = max_norm * F.sqrt("total")
    return head_stats.join(totals, "item").select(
        "item", error_bound.alias("slack"), max_similarity.alias("most")
    )


def _cosines(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Compute the exact cosine ``similarity`` of each pair.

    The weights of ``item`` are sliced to match the blocks of ``other`` and shuffled to them. This
    spreads a large vector across tasks and avoids replicating it for each item it is a candidate for.
    """
    other_vectors = vectors.select(
        [F.col(name).alias(f"other_{name}") for name in vectors.columns]
    )
    other_vectors = other_vectors.withColumnRenamed("other_item", "other")
    pair_block_counts = lookup_join(
        pairs, other_vectors.select("other", "other_blocks").distinct(), ["other"]
    )

    def target_block(feature: Column) -> Column:
        return F.pmod(feature, "other_blocks")

    is_split = F.col("other_blocks") > 1
    target_blocks = F.array_distinct(F.transform(F.map_keys("weights"), target_block))
    block_weights = F.map_filter(
        "weights", lambda feature, _: target_block(feature) == F.col("other_block")
    )
    slices = (
        lookup_join(vectors, _hint_shuffle_hash(pair_block_counts), ["item"])
        .withColumn(
            "other_block",
            F.explode(F.when(is_split, target_blocks).otherwise(F.lit([0]))),
        )
        .withColumn(
            "weights", F.when(is_split, block_weights).otherwise(F.col("weights"))
        )
        .drop("other_blocks")
    )
    product = (
        _dot_product("weights", "other_weights") / F.col("norm") / F.col("other_norm")
    )
    joined = lookup_join(
        slices, _hint_shuffle_hash(other_vectors), ["other", "other_block"]
    )
    products = joined.select("item", "other", product.alias("product"))
    cosine = F.least(F.zeroifnull(F.sum("product")), F.lit(1.0))
    all_pairs = products.unionByName(pairs, allowMissingColumns=True)
    return all_pairs.groupBy("item", "other").agg(cosine.alias("similarity"))


def _search_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    fallback_items: list[str],
    width: int,
    max_norm: float,
) -> tuple[DataFrame, list[DataFrame]]:
    """Return scored pairs with each query item's ``ceiling``, and the intermediates they depend on.

    Items with too few candidates are padded from ``fallback_items``.
    """
    top_features, _ = _split_blocks(vectors, width)
    heads = materialize(
        top_per_group(top_features, ["item"], [F.desc("weight"), "feature"], width)
    )
    top_members = top_per_group(
        _assign_cells(heads), ["cell"], [F.desc("fit"), "item"], width
    )
    leaders = materialize(top_members.select("cell", F.col("item").alias("other")))
    fallback_pairs = queries.withColumn(
        "other", F.explode(F.lit(fallback_items).cast("array<string>"))
    )
    candidates = (
        _generate_candidate_pairs(queries, heads, leaders)
        .unionByName(fallback_pairs, allowMissingColumns=True)
        .filter(F.col("item") != F.col("other"))
        .repartition(get_parallelism(queries.sparkSession), "item")
        .groupBy("item", "other")
        .agg(F.max("similarity").alias("similarity"))
    )
    ranked = materialize(_top_k_pairs(candidates, width + 1))
    best_pruned = ranked.filter(F.col("place") > width).select("item", "similarity")
    upper_bound = F.least(
        F.zeroifnull("similarity") + F.col("slack"), F.col("most")
    ).alias("ceiling")
    bounds = _compute_error_bounds(vectors, heads, leaders, width, max_norm).join(
        best_pruned, "item", "left"
    )
    scored = _cosines(
        ranked.filter(F.col("place") <= width).select("item", "other"), vectors
    )
    return scored.join(bounds.select("item", upper_bound), "item", "left"), [
        heads,
        leaders,
        ranked,
    ]


def find_nearest_neighbours(
    items: DataFrame, weights: DataFrame, k: int, quality: float
) -> DataFrame:
    """Find ``k`` neighbours per ``item``, with rank (``place``) and exact cosine ``similarity``.

    ``weights`` has a non-negative ``weight`` per ``item`` and ``feature``. An item with no weights
    has similarity 0 to all others. The total similarity is guaranteed to be at least ``quality``
    times the optimum. If many items lack discriminative features, this requires an exact search.
    """
    if not 0 <= quality <= 1:
        raise ValueError(f"quality must be from 0 to 1, got {quality}")
    vectors = _build_shared_feature_vectors(weights)
    norms = vectors.groupBy("item").agg(F.sqrt(F.sum("mass")).alias("length"))
    max_norm = norms.agg(F.max("length")).first()[0] or 0.0
    fallback_items = [row.item for row in items.orderBy("item").take(k + 1)]
    # At each rank, the true neighbour's similarity is at most max(similarity, ceiling).
    margin = F.sum(
        F.col("similarity") - quality * F.greatest("similarity", "ceiling") + _ROUNDING
    )
    width = max(k + 1, _FIRST_WIDTH)
    queries = items
    previous_results = []
    while True:
        scored, intermediates = _search_neighbours(
            queries, vectors, fallback_items, width, max_norm
        )
        top_pairs = _top_k_pairs(scored, k)
        if previous_results:
            top_pairs = top_pairs.unionByName(
                previous_results[0].join(queries, "item", "left_anti")
            )
        neighbours, (total_margin,) = materialize_with_metrics(
            top_pairs, F.zeroifnull(margin)
        )
        release(*intermediates, *previous_results)
        if total_margin >= 0:
            release(vectors)
            return neighbours.drop("ceiling")
        unresolved = (
            neighbours.groupBy("item")
            .agg(margin.alias("surplus"))
            .filter("surplus < 0")
        )
        width = width * _WIDENING
        queries = unresolved.select("item")
        previous_results = [neighbours]

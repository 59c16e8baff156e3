"""Approximate aggregations that use mergeable sketches to avoid shuffling every value."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.columns import ColumnOrName, evaluate_once
from storelens.functions.text import clean_key, review_text
from storelens.operators import sentiment
from storelens.sources.tables import read_table, read_tables

PERCENTILES = (10, 25, 50, 75, 90)

# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14

# A KLL sketch of this size retains about 6,000 values, with a rank error of about 0.15%.
_QUANTILE_SKETCH_SIZE = 2048

# A frequent-items sketch with M counters has a count error of at most 3.5 / M of all rows.
_FREQUENCY_ERROR = 3.5

# Pre-aggregate into this many groups so no single task merges a sketch from every input partition.
_MERGE_GROUPS = 256


def distinct_sketch(hash_col: ColumnOrName) -> Column:
    """Aggregate 64-bit hashes into a HyperLogLog sketch."""
    return F.hll_sketch_agg(hash_col, _DISTINCT_SKETCH_BITS)


def approx_category_distincts(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count reviews with text, their apps and their approximate distinct texts per category.

    Texts are sketched per app before the join to avoid shuffling texts or individual reviews.
    """
    app_sketches = (
        reviews.select(
            clean_key("app").alias("app"), evaluate_once(review_text()).alias("text")
        )
        .filter(F.col("text").isNotNull())
        .select("app", F.xxhash64("text").alias("text_hash"))
        .groupBy("app")
        .agg(
            F.count("*").alias("n_reviews"), distinct_sketch("text_hash").alias("texts")
        )
    )
    return (
        app_sketches.join(sentiment.resolve_app_categories(listings), "app")
        .groupBy("category")
        .agg(
            F.sum("n_reviews").alias("n_reviews"),
            F.count("*").alias("approx_apps"),
            F.hll_sketch_estimate(F.hll_union_agg("texts")).alias("approx_texts"),
        )
    )


def approx_polarity_quantiles(
    listings: DataFrame, reviews: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate polarity percentiles per category, with a rank error well under 1%.

    Polarities are sketched per app before the join, so a hot key shuffles one sketch per task.
    """
    sketch = F.kll_sketch_agg_double(
        F.col("polarity").cast("double"), _QUANTILE_SKETCH_SIZE
    )
    merged_sketch = F.kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE)
    probabilities = F.lit([pct / 100 for pct in percentiles])
    return (
        sentiment.valid_reviews(reviews)
        .groupBy("app")
        .agg(F.count("*").alias("valid_reviews"), sketch.alias("sketch"))
        .join(sentiment.resolve_app_categories(listings), "app")
        .groupBy("category")
        .agg(
            F.sum("valid_reviews").alias("valid_reviews"),
            F.kll_sketch_get_quantile_double(merged_sketch, probabilities).alias(
                "polarity"
            ),
        )
        .withColumn("pct", F.lit(list(percentiles)))
        .select("category", "valid_reviews", F.inline(F.arrays_zip("pct", "polarity")))
        .select("category", "pct", "valid_reviews", "polarity")
    )


def approx_most_reviewed_apps(
    reviews: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Find the most-reviewed apps (heavy hitters) in one scan using a frequent-items sketch.

    Includes every app with at least ``min_share`` of all rows and none below ``min_share / 2``.
    The count error is at most ``min_share / 4`` of all rows.
    """
    max_error = min_share / 4
    cutoff = min_share * 3 / 4
    n_counters = F.lit(math.ceil(_FREQUENCY_ERROR / max_error))
    max_items = F.lit(math.ceil(1 / (cutoff - max_error)))
    sketch = F.call_function("approx_top_k_accumulate", F.col("app"), n_counters)
    merged_sketch = F.call_function("approx_top_k_combine", F.col("sketch"), n_counters)
    merge_group = F.pmod(F.spark_partition_id(), _MERGE_GROUPS)
    return (
        reviews.select(clean_key("app").alias("app"), merge_group.alias("group"))
        .groupBy("group")
        .agg(F.count("*").alias("rows"), sketch.alias("sketch"))
        # Group by a constant: a global aggregate fails on empty partitions with no sketch to merge.
        .groupBy(F.lit(True))
        .agg(F.sum("rows").alias("total_reviews"), merged_sketch.alias("sketch"))
        .select(
            "*", F.inline(F.call_function("approx_top_k_estimate", "sketch", max_items))
        )
        .filter(F.col("count") >= cutoff * F.col("total_reviews"))
        .select(
            F.col("item").alias("app"),
            F.col("count").alias("approx_reviews"),
            "total_reviews",
        )
    )


def query_approx_category_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of apps and review texts per category."""
    return approx_category_distincts(
        *read_tables(spark, data_dir, "apps", "app_reviews")
    )


def query_approx_polarity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of review polarity per category."""
    return approx_polarity_quantiles(
        *read_tables(spark, data_dir, "apps", "app_reviews")
    )


def query_approx_most_reviewed_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate review counts for apps with at least 0.1% of all reviews."""
    return approx_most_reviewed_apps(read_table(spark, data_dir, "app_reviews"))

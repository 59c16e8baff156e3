"""Per-app term counts over reviews.

Reviews are shuffled before exploding, since a review is much smaller than its exploded term rows.
Each app's term counts are then co-located, which makes them cheap to store and shuffle.
High-volume apps are salted into parts, and only their partial counts are shuffled again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.session import get_parallelism
from storelens.workspace import materialize

# Sentinel for a review with no terms. Real terms are never empty.
NO_TERM = ""

_REVIEWS_PER_PART = 20_000
_REVIEWS_PER_TASK = 200_000


def _join_and_repartition(reviews: DataFrame, apps: DataFrame) -> DataFrame:
    """Join reviews to their app's columns, partitioned by ``app`` and the salt column ``part``."""
    apps_with_parts = apps.withColumn(
        "parts", F.ceil(F.col("n_reviews") / _REVIEWS_PER_PART)
    )
    skewed_apps = F.broadcast(
        apps_with_parts.filter(F.col("parts") > 1).select("app", "parts")
    )
    # Include the partition ID in the hash so duplicate texts are also spread across parts.
    salt = F.pmod(
        F.xxhash64("terms", F.spark_partition_id()), F.coalesce("parts", F.lit(1))
    )
    replicated_apps = apps_with_parts.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    total_reviews = apps.agg(F.sum("n_reviews")).first()[0] or 0
    n_partitions = max(
        get_parallelism(reviews.sparkSession), total_reviews // _REVIEWS_PER_TASK
    )
    return (
        reviews.join(skewed_apps, "app", "left")
        .select(*reviews.columns, salt.alias("part"))
        .repartition(n_partitions, "app", "part")
        .join(replicated_apps.drop("n_reviews").hint("shuffle_hash"), ["app", "part"])
    )


def count_terms(
    reviews: DataFrame, apps: DataFrame, keys: Sequence[str], aggs: Sequence[Column]
) -> DataFrame:
    """Materialize one row per ``app``, ``keys`` and ``term``. ``aggs`` must be counts or sums.

    ``reviews`` has an ``app`` and an array of ``terms`` containing no spaces. ``apps`` has one row
    per app to count, with its ``n_reviews``. The grouping keys may come from either DataFrame.
    """
    group_cols = ["app", *keys, "term"]
    partial_counts = materialize(
        _join_and_repartition(
            reviews.withColumn("terms", F.array_join("terms", " ")), apps
        )
        .sortWithinPartitions("app", *keys)
        .withColumn("term", F.explode(F.split("terms", " ")))
        .groupBy(*group_cols, "parts", "part")
        .agg(*aggs)
        .drop("part")
    )
    unsalted_counts = partial_counts.filter(F.col("parts") == 1).drop("parts")
    sum_aggs = [
        F.sum(name).alias(name)
        for name in unsalted_counts.columns
        if name not in group_cols
    ]
    merged_counts = (
        partial_counts.filter(F.col("parts") > 1).groupBy(group_cols).agg(*sum_aggs)
    )
    return unsalted_counts.unionByName(materialize(merged_counts))

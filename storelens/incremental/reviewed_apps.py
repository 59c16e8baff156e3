"""Approximate distinct counts of reviewed apps over 1, 7 and 28 days, from daily HLL sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.text import clean_key
from storelens.functions.times import utc_date
from storelens.plans.sketches import distinct_sketch
from storelens.sinks.stored_tables import UpsertTable
from storelens.sources.files import Paths
from storelens.sources.tables import read_review_feed, get_table_path
from storelens.workspace import new_scratch_path

TRAILING_WINDOW_DAYS = (1, 7, 28)


def daily_sketch_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table that stores one HLL sketch (at most 16 KB) per day."""
    return UpsertTable(spark, path, "posted_day date, apps binary", ["posted_day"])


def build_daily_sketches(feed: DataFrame) -> DataFrame:
    """Build an HLL sketch of the app names reviewed on each UTC day."""
    return (
        feed.filter(F.col("posted_at").isNotNull())
        .groupBy(utc_date("posted_at").alias("posted_day"))
        .agg(distinct_sketch(F.xxhash64(clean_key("app"))).alias("apps"))
    )


def estimate_trailing_app_counts(
    sketches: DataFrame, window_days: Sequence[int] = TRAILING_WINDOW_DAYS
) -> DataFrame:
    """Estimate distinct reviewed apps in the trailing windows ending on each day with a sketch."""
    age = F.col("age")
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(F.when(age < days, F.col("apps")))).alias(
            f"apps_{days}d"
        )
        for days in window_days
    ]
    return (
        sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1)))
        )
        .groupBy(F.date_add("posted_day", age).alias("posted_day"))
        .agg(F.min(age).alias("age"), *estimates)
        .filter(age == 0)
        .drop("age")
    )


def run_reviewed_app_counts(
    spark: SparkSession, feed_paths: Paths, output: str
) -> DataFrame:
    """Merge the feed into the sketches in ``output`` and estimate counts from the sketches alone.

    Sketch merges are idempotent, so late, duplicate and overlapping deliveries are all safe.
    """
    table = daily_sketch_table(spark, output)
    sketches = build_daily_sketches(read_review_feed(spark, feed_paths))
    table.accumulate(
        table.next_batch(), sketches, F.hll_union_agg("apps").alias("apps")
    )
    return estimate_trailing_app_counts(table.read())


def query_approx_weekly_reviewed_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct apps reviewed each day and in the trailing 7 and 28 days."""
    feed_path = get_table_path(data_dir, "review_feed")
    return run_reviewed_app_counts(
        spark, feed_path, new_scratch_path(spark, "sketches")
    )

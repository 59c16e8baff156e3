"""Daily metrics from the streaming review feed. Late-arriving reviews update earlier days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens import filesystem
from storelens.functions.times import utc_date
from storelens.operators import sentiment
from storelens.operators.sentiment import (
    METRICS_SCHEMA,
    STANDARD_SENTIMENT,
    TOTALS_SCHEMA,
    SentimentRules,
    avg_polarity,
)
from storelens.sinks.stored_tables import UpsertTable
from storelens.sources.files import Paths
from storelens.sources.tables import read_listings, get_table_path
from storelens.streaming.feed import stream_dated_reviews
from storelens.streaming.runner import AVAILABLE_NOW, TriggerConfig, for_each_batch
from storelens.workspace import materialize, new_scratch_path


def get_category_daily_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the totals table maintained by :func:`run_category_daily_polarity`."""
    schema = (
        f"category string, posted_day date, negative_reviews bigint, {TOTALS_SCHEMA}"
    )
    return UpsertTable(
        spark, filesystem.join(output, "days"), schema, ["category", "posted_day"]
    )


def run_category_daily_polarity(
    spark: SparkSession,
    feed: str,
    listings: Paths,
    output: str,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update and return review counts and mean polarity per category and UTC day.

    Each micro-batch is pre-aggregated by app and day before the category join, so high-volume apps
    do not skew the join.
    """
    table = get_category_daily_table(spark, output)
    categories = materialize(
        sentiment.resolve_app_categories(read_listings(spark, listings))
    )
    sum_aggs = [
        F.sum(name).alias(name) for name in table.columns if name not in table.keys
    ]

    def write_batch(reviews: DataFrame, batch_id: int) -> None:
        daily_totals = reviews.groupBy(
            "app", utc_date("posted_at").alias("posted_day")
        ).agg(*sentiment.polarity_aggs(), sentiment.negative_reviews())
        increments = (
            categories.join(daily_totals, "app").groupBy(*table.keys).agg(*sum_aggs)
        )
        table.accumulate(batch_id, increments, *sum_aggs)

    for_each_batch(stream_dated_reviews(spark, feed, pace), write_batch, output, pace)
    return table.read().select(
        *table.keys, "valid_reviews", "negative_reviews", avg_polarity()
    )


def find_first_qualification(
    daily_totals: DataFrame, rules: SentimentRules
) -> DataFrame:
    """Return the first day on which each app's running totals satisfy ``rules``.

    ``daily_totals`` has one row per ``app`` and ``day``. The result includes the cumulative metrics
    as of that first day and a ``still_qualifies`` flag.
    """
    cumulative_window = Window.partitionBy("app").orderBy("day")
    total_cols = ("valid_reviews", "total_polarity")
    running_totals = daily_totals.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in total_cols}
    )
    first_qualified = F.min(
        F.when(rules.passes(), F.struct(F.col("day").alias("first_day"), *total_cols))
    )
    return (
        running_totals.groupBy("app")
        .agg(
            first_qualified.alias("first"),
            F.max_by(rules.passes(), "day").alias("still_qualifies"),
        )
        .filter(F.col("first").isNotNull())
        .select("app", "first.*", "still_qualifies")
        .select("app", "first_day", "valid_reviews", avg_polarity(), "still_qualifies")
    )


def get_qualification_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the table maintained by :func:`run_first_qualification`."""
    schema = f"app string, first_day date, {METRICS_SCHEMA}, still_qualifies boolean"
    return UpsertTable(spark, filesystem.join(output, "qualified"), schema, ["app"])


def run_first_qualification(
    spark: SparkSession,
    feed: str,
    output: str,
    *,
    rules: SentimentRules = STANDARD_SENTIMENT,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update and return the first UTC day each app met the well-liked thresholds.

    A late-arriving review can change or invalidate that day, so each micro-batch recomputes the
    affected apps from their stored daily totals.
    """
    daily_schema = f"app string, day date, {TOTALS_SCHEMA}"
    daily_table = UpsertTable(
        spark, filesystem.join(output, "days"), daily_schema, ["app", "day"]
    )
    qualification_table = get_qualification_table(spark, output)

    def write_batch(updated_totals: DataFrame, batch_id: int) -> None:
        daily_table.replace(batch_id, updated_totals)
        affected_apps = daily_table.written_by(batch_id).select("app").distinct()
        qualifications = find_first_qualification(
            daily_table.read(among=affected_apps), rules
        )
        qualification_table.replace(
            batch_id,
            qualifications,
            removed=qualification_table.read(among=affected_apps),
        )

    reviews = stream_dated_reviews(spark, feed, pace)
    by_app_day = reviews.groupBy("app", utc_date("posted_at").alias("day"))
    for_each_batch(
        by_app_day.agg(*sentiment.polarity_aggs()), write_batch, output, pace
    )
    return qualification_table.read()


def query_stream_category_daily_polarity(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Stream the review feed and return review counts and mean polarity per category and day."""
    feed = get_table_path(data_dir, "review_feed")
    listings = get_table_path(data_dir, "apps")
    return run_category_daily_polarity(
        spark, feed, listings, new_scratch_path(spark, "daily")
    )


def query_stream_first_qualification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the review feed and return the first day each app met the well-liked thresholds."""
    feed = get_table_path(data_dir, "review_feed")
    return run_first_qualification(
        spark, feed, new_scratch_path(spark, "qualification")
    )

"""Detect strongly negative time windows and review bursts in the streaming review feed."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens import filesystem
from storelens.functions.numbers import total_for_mean
from storelens.functions.times import to_micros, micros_between, time_bucket_index
from storelens.operators import sentiment
from storelens.operators.sentiment import METRICS_SCHEMA, TOTALS_SCHEMA, avg_polarity
from storelens.sinks.stored_tables import UpsertTable, get_timestamp_lower_bound
from storelens.sources.tables import get_table_path
from storelens.streaming.feed import stream_dated_reviews
from storelens.streaming.runner import AVAILABLE_NOW, TriggerConfig, for_each_batch
from storelens.workspace import new_scratch_path

ALERT_WINDOW, ALERT_SLIDE = "6 hours", "1 hour"
BURST_GAP = timedelta(minutes=30)
BURST_REVIEWS = 5


def get_alert_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the table of active alerts maintained by :func:`run_negative_alerts`."""
    schema = f"app string, window_start timestamp, {METRICS_SCHEMA}"
    path = filesystem.join(output, "alerts")
    keys = ["app", "window_start"]
    return UpsertTable(spark, path, schema, keys, ordered_by="window_start")


def run_negative_alerts(
    spark: SparkSession,
    feed: str,
    output: str,
    *,
    min_reviews: int = 10,
    max_polarity: Decimal = Decimal("-0.3"),
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain an alert per app and six-hour sliding window with many reviews and low mean polarity.

    An alert is retracted if later reviews raise the mean above ``max_polarity``. Returns the
    active alerts.
    """
    alert_table = get_alert_table(spark, output)
    review_count = F.col("valid_reviews")
    should_alert = F.col("total_polarity") <= total_for_mean(max_polarity, review_count)

    def upsert_alerts(batch_df: DataFrame, batch_id: int) -> None:
        active_df = batch_df.filter(should_alert).select("*", avg_polarity())
        is_recent = F.col("window_start") >= get_timestamp_lower_bound(
            batch_df, "window_start"
        )
        existing_df = alert_table.read(
            among=batch_df.select(*alert_table.keys), where=is_recent
        )
        alert_table.replace(batch_id, active_df, removed=existing_df)

    window_start = F.window("posted_at", ALERT_WINDOW, ALERT_SLIDE).start.alias(
        "window_start"
    )
    grouped_reviews = stream_dated_reviews(spark, feed, pace).groupBy(
        "app", window_start
    )
    # Counts only increase, so a window below min_reviews cannot have an earlier alert to retract.
    candidates_df = grouped_reviews.agg(*sentiment.polarity_aggs()).filter(
        review_count >= min_reviews
    )
    for_each_batch(candidates_df, upsert_alerts, output, pace)
    return alert_table.read()


def _aggregate_partial_sessions(reviews_df: DataFrame) -> DataFrame:
    """Pre-aggregate reviews per app into ``BURST_GAP``-sized buckets, so none spans two sessions."""
    buckets = reviews_df.groupBy(
        "app", time_bucket_index("posted_at", BURST_GAP).alias("slot")
    )
    time_range_aggs = [
        F.min("posted_at").alias("first_posted_at"),
        F.max("posted_at").alias("last_posted_at"),
    ]
    return buckets.agg(*time_range_aggs, *sentiment.polarity_aggs()).drop("slot")


def _merge_sessions(sessions_df: DataFrame) -> DataFrame:
    """Merge each app's sessions that overlap or are at most ``BURST_GAP`` apart.

    The window function processes at most two rows per app per half hour, regardless of review volume.
    """
    app_window = Window.partitionBy("app").orderBy("first_posted_at")
    prev_max_end = F.max("last_posted_at").over(
        app_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = micros_between(prev_max_end, "first_posted_at") > to_micros(
        BURST_GAP
    )
    return (
        sessions_df.withColumn("after_break", is_new_session)
        .withColumn("chain", F.count_if("after_break").over(app_window))
        .groupBy("app", "chain")
        .agg(
            F.min("first_posted_at").alias("first_posted_at"),
            F.max("last_posted_at").alias("last_posted_at"),
            *sentiment.polarity_merge_aggs(),
        )
    )


def _get_session_table(spark: SparkSession, output: str) -> UpsertTable:
    schema = f"app string, first_posted_at timestamp, last_posted_at timestamp, {TOTALS_SCHEMA}"
    path = filesystem.join(output, "bursts")
    keys = ["app", "first_posted_at"]
    return UpsertTable(spark, path, schema, keys, ordered_by="last_posted_at")


def read_bursts(
    spark: SparkSession, output: str, min_reviews: int = BURST_REVIEWS
) -> DataFrame:
    """Read the bursts stored by :func:`run_review_bursts`, including those still open."""
    bursts_df = (
        _get_session_table(spark, output)
        .read()
        .filter(F.col("valid_reviews") >= min_reviews)
    )
    return bursts_df.select("*", avg_polarity()).drop("total_polarity")


def run_review_bursts(
    spark: SparkSession, feed: str, output: str, *, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Sessionize each app's reviews and return the sessions that qualify as bursts.

    Sessions below the burst threshold are also stored, since a late review can extend or merge them.
    A batch rewrites only sessions that end after, or at most ``BURST_GAP`` before, their app's
    earliest new review.
    """
    session_table = _get_session_table(spark, output)

    def upsert_sessions(batch_df: DataFrame, batch_id: int) -> None:
        earliest_df = batch_df.groupBy("app").agg(F.min("posted_at").alias("start"))
        is_within_gap = micros_between("last_posted_at", "start") <= to_micros(
            BURST_GAP
        )
        is_recent = F.col("last_posted_at") >= get_timestamp_lower_bound(
            batch_df, "posted_at", BURST_GAP
        )
        existing_df = (
            session_table.read(earliest_df.select("app"), is_recent)
            .join(earliest_df, "app")
            .filter(is_within_gap)
        )
        merged_df = _merge_sessions(
            existing_df.drop("start").unionByName(_aggregate_partial_sessions(batch_df))
        )
        session_table.replace(batch_id, merged_df, removed=existing_df)

    for_each_batch(
        stream_dated_reviews(spark, feed, pace), upsert_sessions, output, pace
    )
    return read_bursts(spark, output)


def query_stream_negative_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the review feed and return each app's strongly negative six-hour windows."""
    feed_path = get_table_path(data_dir, "review_feed")
    return run_negative_alerts(spark, feed_path, new_scratch_path(spark, "alerts"))


def query_stream_review_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the review feed and return each app's bursts of closely spaced reviews."""
    feed_path = get_table_path(data_dir, "review_feed")
    return run_review_bursts(spark, feed_path, new_scratch_path(spark, "bursts"))

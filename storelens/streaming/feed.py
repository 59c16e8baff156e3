"""Read, deduplicate and archive the streaming review feed, which has at-least-once delivery."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens import filesystem
from storelens.functions.times import HOUR, to_micros, micros_between, utc_date
from storelens.operators.sentiment import valid_reviews
from storelens.sinks.output import recover_interrupted_overwrite
from storelens.sinks.partitioned import PartitionedTable
from storelens.sources.schemas import REVIEW_FEED_SCHEMA
from storelens.sources.tables import get_table_path
from storelens.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    for_each_batch,
    stream_table,
)
from storelens.workspace import new_scratch_path

UNKNOWN_DAY = "unknown"


def stream_dated_reviews(
    spark: SparkSession, feed: str, pace: TriggerConfig
) -> DataFrame:
    """Stream ``review_id``, ``app``, ``posted_at`` and ``polarity`` of valid, timestamped reviews.

    Deduplicates on ``review_id``, which distributes state evenly even when one app is a hot key.
    """
    raw_reviews = stream_table(spark, feed, REVIEW_FEED_SCHEMA, pace)
    return (
        valid_reviews(raw_reviews.filter(F.col("posted_at").isNotNull()))
        .select("review_id", "app", "posted_at", "polarity")
        .dropDuplicates(["review_id"])
    )


def get_archive_table(spark: SparkSession, output: str) -> PartitionedTable:
    """Return the table written by :func:`run_review_archive`."""
    schema = f"{REVIEW_FEED_SCHEMA}, posted_day string"
    return PartitionedTable(
        spark, filesystem.join(output, "archive"), schema, ["posted_day"]
    )


def read_archive(spark: SparkSession, output: str) -> DataFrame:
    """Read the reviews written by :func:`run_review_archive`, including ``posted_day``."""
    return get_archive_table(spark, output).read()


def summarize_arrivals(
    archive: DataFrame, late_threshold: timedelta = HOUR
) -> DataFrame:
    """Return the review count, late-arrival count and latest ``received_at`` per posting day."""
    is_late = micros_between("posted_at", "received_at") > to_micros(late_threshold)
    return archive.groupBy("posted_day").agg(
        F.count("*").alias("n_reviews"),
        F.count_if(is_late).alias("late_reviews"),
        F.max("received_at").alias("last_received_at"),
    )


def run_review_archive(
    spark: SparkSession, feed: str, output: str, *, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Archive each review exactly once, unmodified and partitioned by UTC posting day.

    Returns the result of :func:`summarize_arrivals` for the whole archive.
    """
    archive_table = get_archive_table(spark, output)
    recover_interrupted_overwrite(spark, archive_table.path)
    archive_table.settle()

    def write_batch(reviews: DataFrame, batch_id: int) -> None:
        # A replayed batch must still be evaluated so its IDs are added to the deduplication state.
        if not archive_table.append(batch_id, reviews):
            reviews.count()

    posted_day = F.coalesce(utc_date("posted_at").cast("string"), F.lit(UNKNOWN_DAY))
    deduplicated = stream_table(spark, feed, REVIEW_FEED_SCHEMA, pace).dropDuplicates(
        ["review_id"]
    )
    for_each_batch(
        deduplicated.withColumn("posted_day", posted_day),
        write_batch,
        output,
        pace,
        cached=False,
    )
    return summarize_arrivals(archive_table.read())


def query_stream_review_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the review feed by posting day and summarize late arrivals."""
    feed = get_table_path(data_dir, "review_feed")
    return run_review_archive(spark, feed, new_scratch_path(spark, "reviews"))

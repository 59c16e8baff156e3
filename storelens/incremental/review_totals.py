"""Incrementally maintained review totals per app, so reports need not reprocess old reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens import filesystem
from storelens.functions.numbers import POLARITY_TYPE
from storelens.functions.times import utc_date
from storelens.incremental.batches import DEFAULT_BATCHES, split_into_batches
from storelens.operators import sentiment
from storelens.sinks.stored_tables import (
    AppendTable,
    UpsertTable,
    build_date_range_filter,
)
from storelens.sources.files import Paths
from storelens.sources.tables import read_review_feed, read_reviews, get_table_path
from storelens.workspace import new_scratch_path

_LEDGER_SCHEMA = f"review_id bigint, received_at timestamp, day date, app string, polarity {POLARITY_TYPE}"
_TOTALS_SCHEMA = f"app string, {sentiment.TOTALS_SCHEMA}, new_reviews bigint, last_received_at timestamp"


class ReviewTotals:
    """Per-app review totals, with a ledger of processed feed reviews to prevent double counting."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._counted = AppendTable(
            spark, filesystem.join(path, "counted"), _LEDGER_SCHEMA
        )
        self._totals = UpsertTable(
            spark, filesystem.join(path, "totals"), _TOTALS_SCHEMA, ["app"]
        )

    def is_started(self) -> bool:
        """Return whether the totals table has been initialized."""
        return self._totals.last_batch() >= 0

    def start(self, reviews: DataFrame) -> None:
        """Initialize the totals from a crawl's reviews. Do nothing if already initialized."""
        if self.is_started():
            return
        feed_defaults = {"new_reviews": F.lit(0), "last_received_at": F.lit(None)}
        self._totals.replace(
            0, sentiment.compute_review_totals(reviews).withColumns(feed_defaults)
        )

    def merge(self, feed: DataFrame) -> None:
        """Merge valid reviews that have not been counted yet into the totals.

        Reviews are appended to the ledger first, and the totals are then updated from it. If the
        job fails between the two writes, the next merge applies the pending ledger rows.
        """
        if not self.is_started():
            raise RuntimeError(
                "start the totals from a crawl's reviews before merging the feed"
            )
        batch_id = max(self._counted.next_batch(), self._totals.next_batch())
        feed = feed.withColumn("day", utc_date("received_at"))
        # Duplicates share a first-received date, so ledger files for other dates can be skipped.
        processed_reviews = self._counted.read().filter(
            build_date_range_filter(feed, "day")
        )
        incoming_reviews = (
            sentiment.valid_reviews(feed).select(processed_reviews.columns).distinct()
        )
        self._counted.append(
            batch_id, incoming_reviews.join(processed_reviews, "review_id", "left_anti")
        )

        increments = (
            self._counted.read(after=self._totals.last_batch())
            .groupBy("app")
            .agg(
                *sentiment.polarity_aggs(),
                F.max("received_at").alias("last_received_at"),
            )
            .withColumn("new_reviews", F.col("valid_reviews"))
        )
        self._totals.accumulate(
            batch_id,
            increments,
            *sentiment.polarity_merge_aggs(),
            F.sum("new_reviews").alias("new_reviews"),
            F.max("last_received_at").alias("last_received_at"),
        )

    def read(self) -> DataFrame:
        """Return each app's totals, mean polarity, feed review count and latest received time."""
        return self._totals.read().select(
            "app",
            "valid_reviews",
            "new_reviews",
            "total_polarity",
            sentiment.avg_polarity(),
            "last_received_at",
        )


def run_review_totals_merge(
    spark: SparkSession,
    review_paths: Paths,
    feed_paths: Paths,
    output: str,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Merge the feed into the totals in ``output``. Only the first run reads ``review_paths``."""
    totals = ReviewTotals(spark, output)
    if not totals.is_started():
        totals.start(read_reviews(spark, review_paths))
    for batch in split_into_batches(
        read_review_feed(spark, feed_paths), "received_at", batches
    ):
        totals.merge(batch)
    return totals.read()


def query_review_totals_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored per-app totals after merging the entire feed."""
    review_path = get_table_path(data_dir, "app_reviews")
    feed_path = get_table_path(data_dir, "review_feed")
    return run_review_totals_merge(
        spark, review_path, feed_path, new_scratch_path(spark, "totals")
    )

"""Streaming ingestion and reporting for raw exports arriving in a landing directory.

These jobs reuse the transformations of their batch counterparts, so both produce the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens import filesystem
from storelens.jobs.ingest import TABLE_NAMES, route_lines, split_lines
from storelens.operators import pricing, sentiment
from storelens.operators.sentiment import STANDARD_SENTIMENT, SentimentRules
from storelens.sinks.stored_tables import AppendTable, UpsertTable
from storelens.sources import records, schemas
from storelens.sources.records import LISTING, MALFORMED, REVIEW
from storelens.sources.tables import get_table_path
from storelens.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    for_each_batch,
    stream_lines,
)
from storelens.workspace import new_scratch_path

_SCHEMAS = {
    LISTING: f"{schemas.LISTINGS_SCHEMA}, file_name string",
    REVIEW: f"{schemas.REVIEWS_SCHEMA}, file_name string",
    MALFORMED: "line string, file_name string",
}


def get_ingested_tables(spark: SparkSession, output: str) -> dict[str, AppendTable]:
    """Return the tables written by :func:`run_stream_ingest`, keyed by record kind."""
    return {
        kind: AppendTable(spark, filesystem.join(output, name), _SCHEMAS[kind])
        for kind, name in TABLE_NAMES.items()
    }


def run_stream_ingest(
    spark: SparkSession,
    landing: str,
    output: str,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append each incoming line exactly once to the listings, reviews or quarantine table.

    Returns the total ``listing_rows`` and ``review_rows`` stored for each app after the run.
    """
    tables = get_ingested_tables(spark, output)

    def write_batch(classified_lines: DataFrame, batch_id: int) -> None:
        for kind, df in route_lines(classified_lines).items():
            tables[kind].append(batch_id, df)

    for_each_batch(
        split_lines(stream_lines(spark, landing, pace)), write_batch, output, pace
    )
    listings, reviews = (
        tables[kind].read().select(STANDARD_SENTIMENT.app(), F.lit(kind).alias("kind"))
        for kind in (LISTING, REVIEW)
    )
    count_aggs = [
        F.count_if(records.is_kind(kind)).alias(f"{kind}_rows")
        for kind in (LISTING, REVIEW)
    ]
    return listings.unionByName(reviews).groupBy("app").agg(*count_aggs)


def get_pricing_report_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the report table maintained by :func:`run_stream_category_pricing`."""
    return UpsertTable(
        spark, filesystem.join(output, "report"), pricing.REPORT_SCHEMA, ["category"]
    )


def run_stream_category_pricing(
    spark: SparkSession,
    landing: str,
    output: str,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Update the category pricing report on each micro-batch and return it."""
    report_table = get_pricing_report_table(spark, output)
    pricing_stream = pricing.category_pricing(
        records.parse_listings(stream_lines(spark, landing, pace))
    )
    for_each_batch(
        pricing_stream,
        lambda df, batch_id: report_table.replace(batch_id, df),
        output,
        pace,
    )
    return report_table.read()


def get_sentiment_report_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the report table maintained by :func:`run_stream_app_sentiment`."""
    schema = f"app string, category string, {sentiment.METRICS_SCHEMA}"
    return UpsertTable(spark, filesystem.join(output, "report"), schema, ["app"])


def run_stream_app_sentiment(
    spark: SparkSession,
    landing: str,
    output: str,
    *,
    rules: SentimentRules = STANDARD_SENTIMENT,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Update the well-liked apps report on each micro-batch and return it.

    Each batch is merged into stored per-app totals, so listings and reviews may arrive in any
    order. Apps that no longer qualify are deleted from the report.
    """
    schema = f"app string, category string, {sentiment.TOTALS_SCHEMA}"
    totals_table = UpsertTable(
        spark, filesystem.join(output, "totals"), schema, ["app"]
    )
    report_table = get_sentiment_report_table(spark, output)

    def write_batch(lines: DataFrame, batch_id: int) -> None:
        increments = sentiment.aggregate_mixed_records(
            records.parse_mixed_records(lines), rules
        )
        totals_table.accumulate(batch_id, increments, *sentiment.app_merge_aggs())
        # Counts only grow, so an app that still has too few reviews has never been in the report.
        updated_totals = totals_table.written_by(batch_id).filter(
            rules.enough_reviews()
        )
        well_liked_apps = sentiment.build_well_liked_report(updated_totals, rules)
        report_table.replace(
            batch_id,
            well_liked_apps,
            removed=report_table.read(among=updated_totals.select("app")),
        )

    for_each_batch(
        stream_lines(spark, landing, pace), write_batch, output, pace, cached=False
    )
    return report_table.read()


def query_stream_ingest_mixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw lines into their tables and count the stored rows per app."""
    landing = get_table_path(data_dir, "store_lines")
    return run_stream_ingest(spark, landing, new_scratch_path(spark, "tables"))


def query_stream_category_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw lines and return the category pricing report."""
    landing = get_table_path(data_dir, "store_lines")
    return run_stream_category_pricing(
        spark, landing, new_scratch_path(spark, "category")
    )


def query_stream_app_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw lines and return the well-liked apps report."""
    landing = get_table_path(data_dir, "store_lines")
    return run_stream_app_sentiment(
        spark, landing, new_scratch_path(spark, "sentiment")
    )

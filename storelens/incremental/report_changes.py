"""Compare the published well-liked report before and after including the review feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens import filesystem
from storelens.functions.numbers import DECIMAL_18_2
from storelens.jobs.store_reports import SENTIMENT_FORMAT
from storelens.operators import sentiment
from storelens.sinks.output import validate_output_path, publishing
from storelens.sinks.reports import read_report, write_report
from storelens.sources.files import Paths
from storelens.sources.tables import (
    read_listings,
    read_review_feed,
    read_reviews,
    get_table_path,
)
from storelens.workspace import materialize, new_scratch_path

OLD, NEW = "old", "new"


def _read_report_metrics(
    spark: SparkSession, report_path: str, prefix: str
) -> DataFrame:
    # A category may contain the separator, so index the metrics from the end of the line.
    values = F.split("report_value", SENTIMENT_FORMAT.separator)
    return read_report(spark, report_path).select(
        F.col("report_key").alias("app"),
        F.element_at(values, -2).cast("bigint").alias(f"{prefix}_reviews"),
        F.element_at(values, -1).cast(DECIMAL_18_2).alias(f"{prefix}_polarity"),
    )


def compare_reports(spark: SparkSession, old_path: str, new_path: str) -> DataFrame:
    """Return the apps that ``entered``, ``left`` or ``changed`` between two published reports."""
    old = _read_report_metrics(spark, old_path, OLD)
    new = _read_report_metrics(spark, new_path, NEW)
    metrics_changed = (F.col("old_reviews") != F.col("new_reviews")) | (
        F.col("old_polarity") != F.col("new_polarity")
    )
    status = (
        F.when(F.col("old_reviews").isNull(), "entered")
        .when(F.col("new_reviews").isNull(), "left")
        .when(metrics_changed, "changed")
    )
    return (
        old.join(new, "app", "full")
        .select("app", status.alias("status"), *old.columns[1:], *new.columns[1:])
        .filter(F.col("status").isNotNull())
    )


def run_sentiment_changes(
    spark: SparkSession,
    listing_paths: Paths,
    review_paths: Paths,
    feed_paths: Paths,
    output: str,
    *,
    replace: bool = False,
) -> DataFrame:
    """Publish the report without the feed (``old``) and with it (``new``), then diff the files.

    The crawl's reviews are aggregated once and reused for both reports.
    """
    validate_output_path(
        spark, output, listing_paths, review_paths, feed_paths, replace=replace
    )
    feed = read_review_feed(spark, feed_paths).select(
        "review_id", "app", "sentiment_polarity"
    )
    crawl_totals = sentiment.compute_review_totals(
        read_reviews(spark, review_paths)
    ).withColumn("since", F.lit(OLD))
    feed_totals = sentiment.compute_review_totals(feed.distinct()).withColumn(
        "since", F.lit(NEW)
    )
    eligible_apps = sentiment.get_eligible_apps(read_listings(spark, listing_paths))
    totals = materialize(
        crawl_totals.unionByName(feed_totals).join(eligible_apps, "app")
    )
    totals_by_version = {
        OLD: totals.filter(F.col("since") == OLD),
        NEW: totals.groupBy("app", "category").agg(*sentiment.polarity_merge_aggs()),
    }
    with publishing(spark, output, replace) as folder:
        for version, app_totals in totals_by_version.items():
            report = sentiment.build_well_liked_report(app_totals)
            write_report(
                report, filesystem.join(folder, version), SENTIMENT_FORMAT.reversible()
            )
    return compare_reports(
        spark, filesystem.join(output, OLD), filesystem.join(output, NEW)
    )


def query_app_sentiment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return apps that enter, leave or change in the well-liked report once the feed is added."""
    inputs = [
        get_table_path(data_dir, name)
        for name in ("apps", "app_reviews", "review_feed")
    ]
    return run_sentiment_changes(spark, *inputs, new_scratch_path(spark, "reports"))

"""Jobs that build the two store reports as sorted text files from raw exports or loaded tables.

*Category pricing* gives each category's free apps, paid apps and mean paid price. *App sentiment*
lists the apps rated Everyone that meet the review count and average polarity thresholds. Each job
returns the rows it wrote.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens import filesystem
from storelens.operators import pricing, sentiment
from storelens.operators.pricing import PricingRules
from storelens.operators.ranking import partition_by_range, with_row_numbers
from storelens.operators.sentiment import SentimentRules
from storelens.sinks.output import validate_output_path
from storelens.sinks.reports import (
    FileLayout,
    ReportFormat,
    publish_report,
    read_report,
    write_report,
)
from storelens.sources import records
from storelens.sources.files import Paths
from storelens.sources.lines import read_lines
from storelens.sources.records import Dialect
from storelens.sources.tables import read_listings, read_reviews, get_table_path
from storelens.workspace import materialize, release, new_scratch_path

PRICING_FORMAT = ReportFormat(
    ("category",), ("free_apps", "paid_apps", "avg_paid_price")
)
SENTIMENT_FORMAT = ReportFormat(("app",), ("category", "valid_reviews", "avg_polarity"))

DEFAULT_EXPORTS = "exports"
DEFAULT_PRICING_OUTPUT = "output/category"
DEFAULT_SENTIMENT_OUTPUT = "output/sentiment"


def run_category_pricing(
    spark: SparkSession,
    exports: Paths,
    output: str,
    *,
    rules: PricingRules = pricing.STANDARD_PRICING,
    dialect: Dialect = records.STANDARD_DIALECT,
    replace: bool = False,
) -> DataFrame:
    """Write the category pricing report from raw exports, skipping non-listing lines."""
    validate_output_path(spark, output, exports, replace=replace)
    listings_df = records.parse_listings(read_lines(spark, exports), dialect)
    report_df = pricing.category_pricing(listings_df, rules)
    return publish_report(report_df, output, PRICING_FORMAT, replace)


def run_app_sentiment(
    spark: SparkSession,
    exports: Paths,
    output: str,
    *,
    rules: SentimentRules = sentiment.STANDARD_SENTIMENT,
    dialect: Dialect = records.STANDARD_DIALECT,
    replace: bool = False,
) -> DataFrame:
    """Write the well-liked apps report from a single scan of mixed raw exports."""
    validate_output_path(spark, output, exports, replace=replace)
    mixed_df = records.parse_mixed_records(read_lines(spark, exports), dialect)
    report_df = sentiment.build_well_liked_report(
        sentiment.aggregate_mixed_records(mixed_df, rules), rules
    )
    return publish_report(report_df, output, SENTIMENT_FORMAT, replace)


def run_category_pricing_strict(
    spark: SparkSession,
    exports: Paths = DEFAULT_EXPORTS,
    output: str = DEFAULT_PRICING_OUTPUT,
) -> DataFrame:
    """Write category pricing for the Free and Paid types only, overwriting existing output."""
    return run_category_pricing(
        spark,
        exports,
        output,
        rules=pricing.STRICT_PRICING,
        dialect=records.STRICT_DIALECT,
        replace=True,
    )


def run_app_sentiment_rounded(
    spark: SparkSession,
    exports: Paths = DEFAULT_EXPORTS,
    output: str = DEFAULT_SENTIMENT_OUTPUT,
) -> DataFrame:
    """Write well-liked apps using labelled reviews and the rounded mean, overwriting the output."""
    rules = sentiment.ROUNDED_SENTIMENT
    return run_app_sentiment(
        spark,
        exports,
        output,
        rules=rules,
        dialect=records.STRICT_DIALECT,
        replace=True,
    )


def run_category_pricing_verbatim(
    spark: SparkSession, listings: Paths, output: str, *, replace: bool = False
) -> DataFrame:
    """Write category pricing with untrimmed keys and a ``NaN`` mean where no apps are paid."""
    validate_output_path(spark, output, listings, replace=replace)
    report_df = pricing.category_pricing(
        read_listings(spark, listings), pricing.VERBATIM_PRICING
    )
    return publish_report(report_df, output, PRICING_FORMAT, replace)


def run_app_sentiment_verbatim(
    spark: SparkSession,
    listings: Paths,
    reviews: Paths,
    output: str,
    *,
    replace: bool = False,
) -> DataFrame:
    """Write the well-liked apps report, joining on exact, untrimmed app names."""
    validate_output_path(spark, output, listings, reviews, replace=replace)
    report_df = sentiment.well_liked_apps(
        read_listings(spark, listings),
        read_reviews(spark, reviews),
        sentiment.VERBATIM_SENTIMENT,
    )
    return publish_report(report_df, output, SENTIMENT_FORMAT, replace)


def run_sorted_app_report(
    spark: SparkSession,
    listings: Paths,
    reviews: Paths,
    output: str,
    *,
    single_file: bool = False,
    replace: bool = False,
) -> DataFrame:
    """Write every reviewed app rated Everyone, without thresholds, globally sorted across files.

    Returns each ``app`` with its ``line`` and that line's ``line_no`` in the whole report.
    """
    validate_output_path(spark, output, listings, reviews, replace=replace)
    report_df = (
        sentiment.join_app_totals(
            read_listings(spark, listings), read_reviews(spark, reviews)
        )
        .select("app", "category", "valid_reviews", sentiment.avg_polarity())
        .withColumn("written_key", SENTIMENT_FORMAT.key())
    )
    partitioned_df = partition_by_range(report_df, "written_key")
    layout = FileLayout.SINGLE_FILE if single_file else FileLayout.TOTAL_ORDER
    write_report(
        partitioned_df, output, SENTIMENT_FORMAT, layout=layout, replace=replace
    )
    numbered_df = with_row_numbers(partitioned_df, "written_key", "line_no")
    return numbered_df.select("app", "line_no", SENTIMENT_FORMAT.line().alias("line"))


def _write_reports(mixed_df: DataFrame, output_dirs: Mapping[str, str]) -> None:
    """Write the requested reports from a shared aggregate, so the exports are scanned only once."""
    summary_df = materialize(
        sentiment.parse_reviews(pricing.classify_pricing(mixed_df))
        .groupBy("app", "kind", "category", "content_rating")
        .agg(*pricing.pricing_aggs(), *sentiment.polarity_aggs())
    )
    listings_df = summary_df.filter(records.is_kind(records.LISTING))
    category_totals_df = listings_df.groupBy("category").agg(
        *pricing.pricing_merge_aggs()
    )
    category = F.min(sentiment.STANDARD_SENTIMENT.eligible_category()).alias("category")
    app_totals_df = summary_df.groupBy("app").agg(
        category, *sentiment.polarity_merge_aggs()
    )
    reports = {
        "category": (
            pricing.build_pricing_report(category_totals_df, "category"),
            PRICING_FORMAT,
        ),
        "sentiment": (
            sentiment.build_well_liked_report(app_totals_df),
            SENTIMENT_FORMAT,
        ),
    }
    for name, output_dir in output_dirs.items():
        report_df, report_format = reports[name]
        write_report(report_df, output_dir, report_format.reversible(), replace=True)
    release(summary_df)


def run_store_reports(spark: SparkSession, exports: Paths, output: str) -> DataFrame:
    """Write both reports to ``category`` and ``sentiment`` in ``output``, and read them back.

    The job is resumable: a rerun skips completed reports and rebuilds the rest.
    """
    output_dirs = {
        name: filesystem.join(output, name) for name in ("category", "sentiment")
    }
    pending_dirs = {
        name: path
        for name, path in output_dirs.items()
        if not filesystem.is_complete(spark, path)
    }
    for output_dir in pending_dirs.values():
        validate_output_path(spark, output_dir, exports, replace=True)
    if pending_dirs:
        _write_reports(
            records.parse_mixed_records(read_lines(spark, exports)), pending_dirs
        )
    category_df, sentiment_df = (
        read_report(spark, output_dir).select(F.lit(name).alias("report"), "*")
        for name, output_dir in output_dirs.items()
    )
    return category_df.unionByName(sentiment_df)


def query_category_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report free apps, paid apps and mean paid price per category from raw lines."""
    exports = get_table_path(data_dir, "store_lines")
    return run_category_pricing(spark, exports, new_scratch_path(spark, "category"))


def query_app_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the well-liked apps rated Everyone from raw lines."""
    exports = get_table_path(data_dir, "store_lines")
    return run_app_sentiment(spark, exports, new_scratch_path(spark, "sentiment"))


def query_category_pricing_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report category pricing from raw lines, counting only the Free and Paid types."""
    exports = get_table_path(data_dir, "store_lines")
    return run_category_pricing_strict(
        spark, exports, new_scratch_path(spark, "category")
    )


def query_app_sentiment_rounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report well-liked apps from raw lines, using labelled reviews and the rounded mean."""
    exports = get_table_path(data_dir, "store_lines")
    return run_app_sentiment_rounded(
        spark, exports, new_scratch_path(spark, "sentiment")
    )


def query_category_pricing_verbatim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report category pricing from loaded listings, with untrimmed keys."""
    listings = get_table_path(data_dir, "apps")
    return run_category_pricing_verbatim(
        spark, listings, new_scratch_path(spark, "category")
    )


def query_app_sentiment_verbatim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report well-liked apps from loaded tables, joining on exact, untrimmed app names."""
    listings = get_table_path(data_dir, "apps")
    reviews = get_table_path(data_dir, "app_reviews")
    return run_app_sentiment_verbatim(
        spark, listings, reviews, new_scratch_path(spark, "sentiment")
    )


def query_sorted_app_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full per-app report with global line numbers."""
    listings = get_table_path(data_dir, "apps")
    reviews = get_table_path(data_dir, "app_reviews")
    return run_sorted_app_report(
        spark, listings, reviews, new_scratch_path(spark, "apps")
    )


def query_store_reports_resumable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both store reports in one resumable run and read them back from their files."""
    exports = get_table_path(data_dir, "store_lines")
    return run_store_reports(spark, exports, new_scratch_path(spark, "reports"))

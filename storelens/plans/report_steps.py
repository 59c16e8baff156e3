"""Queries that expose the intermediate results of the two store reports.

Use these to trace an unexpected report value through each transformation. They call the same
functions as the reports and are listed in pipeline order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.numbers import parse_polarity, parse_price, rounded_mean
from storelens.functions.text import clean_key
from storelens.jobs.store_reports import PRICING_FORMAT, SENTIMENT_FORMAT
from storelens.operators import pricing, sentiment
from storelens.operators.ranking import partition_by_range, with_row_numbers
from storelens.operators.sentiment import STANDARD_SENTIMENT as RULES
from storelens.sinks.reports import read_report, write_report
from storelens.sources import records
from storelens.sources.tables import read_table
from storelens.workspace import new_scratch_path


def _load_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    totals = pricing.compute_category_totals(read_table(spark, data_dir, "apps"))
    return totals.filter(pricing.has_listings())


def _load_review_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment.compute_review_totals(read_table(spark, data_dir, "app_reviews"))


def query_drop_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop header lines from the raw input, wherever they appear in a file."""
    lines = read_table(spark, data_dir, "store_lines")
    classified = records.classify_lines(lines)
    return classified.filter(~records.is_kind(records.HEADER)).select(lines.columns)


def query_drop_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop header, blank and malformed lines, and label the rest with their record type."""
    classified = records.classify_lines(read_table(spark, data_dir, "store_lines"))
    return classified.filter(records.is_kind(records.LISTING, records.REVIEW)).drop(
        "fields"
    )


def query_project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project raw listings and reviews to the columns used by the reports."""
    columns = [
        "app",
        "category",
        "type",
        "price",
        "content_rating",
        "sentiment",
        "sentiment_polarity",
    ]
    return records.parse_mixed_records(
        read_table(spark, data_dir, "store_lines")
    ).select("kind", *columns)


def query_trim_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's name, category and type, normalized for comparison."""
    keys = [clean_key(name).alias(name) for name in ("app", "category", "type")]
    return read_table(spark, data_dir, "apps").select(keys)


def query_clean_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct price string with its parsed value and listing count."""
    grouped = read_table(spark, data_dir, "apps").groupBy(
        F.col("price").alias("price_text")
    )
    return grouped.agg(F.count("*").alias("listings")).withColumn(
        "price", parse_price("price_text")
    )


def query_classify_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each listing as free, paid (with its price) or neither."""
    classified = pricing.classify_pricing(read_table(spark, data_dir, "apps"))
    return classified.select(RULES.app(), "category", "is_free", "paid_price")


def query_count_free_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count free and paid listings per category."""
    return _load_category_totals(spark, data_dir).select(
        "category", "free_apps", "paid_apps"
    )


def query_sum_paid_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum of paid prices per category, or null if it has no paid listings."""
    return _load_category_totals(spark, data_dir).select("category", "paid_total")


def query_mean_paid_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean paid price per category, or null if it has no paid listings."""
    mean = rounded_mean("paid_total", "paid_apps").alias("avg_paid_price")
    return _load_category_totals(spark, data_dir).select(
        "category", "paid_apps", "paid_total", mean
    )


def query_fill_empty_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's reported metrics, with a mean of 0.00 if it has no paid listings."""
    return pricing.category_pricing(read_table(spark, data_dir, "apps"))


def query_filter_content_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings whose content rating is exactly Everyone."""
    return read_table(spark, data_dir, "apps").filter(RULES.suits_audience())


def query_cast_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct polarity string with its parsed value and review count."""
    grouped = read_table(spark, data_dir, "app_reviews").groupBy("sentiment_polarity")
    return grouped.agg(F.count("*").alias("n_reviews")).withColumn(
        "polarity", parse_polarity()
    )


def query_filter_valid_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews with a valid polarity, whether or not they have text."""
    reviews = read_table(spark, data_dir, "app_reviews")
    return sentiment.valid_reviews(reviews).select("app", "sentiment", "polarity")


def query_count_valid_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid reviews per app, omitting apps that have none."""
    return _load_review_totals(spark, data_dir).select("app", "valid_reviews")


def query_mean_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact sum and unrounded mean of each app's polarities."""
    mean = F.col("total_polarity").cast("double") / F.col("valid_reviews")
    return _load_review_totals(spark, data_dir).withColumn("mean_polarity", mean)


def query_round_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each app's mean polarity as reported, rounded half-up to two decimal places."""
    return _load_review_totals(spark, data_dir).select("app", sentiment.avg_polarity())


def query_having_min_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals for apps that meet the minimum valid review count."""
    return _load_review_totals(spark, data_dir).filter(RULES.enough_reviews())


def query_having_min_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals for apps whose unrounded mean polarity meets the threshold."""
    return _load_review_totals(spark, data_dir).filter(RULES.warm_enough())


def query_join_apps_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review totals and category for each reviewed app with a listing rated Everyone."""
    listings, reviews = (
        read_table(spark, data_dir, name) for name in ("apps", "app_reviews")
    )
    return sentiment.join_app_totals(listings, reviews)


def query_quote_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed app name with its formatted report key."""
    app_names = read_table(spark, data_dir, "apps").select(RULES.app()).distinct()
    return app_names.withColumn("written_key", SENTIMENT_FORMAT.key())


def query_format_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category with its formatted pricing report values."""
    report = pricing.category_pricing(read_table(spark, data_dir, "apps"))
    return report.select("category", PRICING_FORMAT.value().alias("written_value"))


def query_order_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the listed app names in byte order of their formatted keys, including quotes."""
    partitioned = partition_by_range(query_quote_keys(spark, data_dir), "written_key")
    return with_row_numbers(partitioned, "written_key", "position").drop("range_no")


def query_write_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the well-liked report from the loaded tables, write it as text and read it back."""
    listings, reviews = (
        read_table(spark, data_dir, name) for name in ("apps", "app_reviews")
    )
    output_dir = new_scratch_path(spark, "sentiment")
    report = sentiment.well_liked_apps(listings, reviews)
    write_report(report, output_dir, SENTIMENT_FORMAT.reversible())
    return read_report(spark, output_dir)

"""Detailed pricing analyses that extend the category pricing report."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.listing_fields import parse_genres, parse_installs
from storelens.functions.numbers import DECIMAL_18_2, rounded_mean
from storelens.functions.text import clean_key, empty_if_null
from storelens.operators import pricing
from storelens.operators.ranking import exact_quantiles, top_per_group
from storelens.operators.skew import lookup_join
from storelens.sources.tables import read_table
from storelens.workspace import materialize

ALL = "ALL"
QUARTILES = {
    "min_price": Fraction(0),
    "q1_price": Fraction(1, 4),
    "median_price": Fraction(1, 2),
    "q3_price": Fraction(3, 4),
    "max_price": Fraction(1),
}

# Prices are sorted in buckets of this width, each holding at most 10,000 distinct values.
_PRICE_BUCKET_WIDTH = 100
_MAX_INSTALL_DIGITS = 12


def compute_category_pricing_distinct_apps(listings: DataFrame) -> DataFrame:
    """Compute category pricing over deduplicated apps, counting duplicates in ``surplus_rows``.

    Within a category, an app counts as paid if any of its listings is, at its highest price.
    """
    has_valid_price = F.col("is_free") | F.col("paid_price").isNotNull()
    distinct_apps = (
        pricing.classify_pricing(listings)
        .groupBy("category", clean_key("app"))
        .agg(
            F.count_if(has_valid_price).alias("listings"),
            F.max("paid_price").alias("paid_price"),
        )
        .filter(F.col("listings") > 0)
        .withColumn("is_free", F.col("paid_price").isNull())
    )
    duplicate_count = F.sum(F.col("listings") - 1).alias("surplus_rows")
    totals = distinct_apps.groupBy("category").agg(
        *pricing.pricing_aggs(), duplicate_count
    )
    return totals.select("category", *pricing.pricing_metrics(), "surplus_rows")


def pricing_cube(listings: DataFrame) -> DataFrame:
    """Aggregate pricing by category and content rating, with subtotals and a grand total.

    The cube runs over pre-aggregated groups, so listings are not duplicated per grouping set.
    """
    base_totals = (
        pricing.classify_pricing(listings)
        .groupBy("category", empty_if_null("content_rating").alias("content_rating"))
        .agg(*pricing.pricing_aggs())
    )
    levels = F.lit(["both", "category", "content_rating", "total"])
    grouped_by = F.get(levels, F.grouping_id().cast("int")).alias("grouped_by")
    keys = ["category", "content_rating"]
    totals = base_totals.cube(*keys).agg(grouped_by, *pricing.pricing_merge_aggs())
    return pricing.build_pricing_report(totals.fillna(ALL, keys), "grouped_by", *keys)


def genre_pricing(listings: DataFrame) -> DataFrame:
    """Aggregate pricing by genre, counting a listing once in each of its genres."""
    genre_list_totals = (
        pricing.classify_pricing(listings)
        .groupBy("genres")
        .agg(*pricing.pricing_aggs())
    )
    by_genre = genre_list_totals.withColumn("genre", F.explode(parse_genres())).groupBy(
        "genre"
    )
    return pricing.build_pricing_report(
        by_genre.agg(*pricing.pricing_merge_aggs()), "genre"
    )


def _compute_quartiles(histogram: DataFrame) -> DataFrame:
    price_bucket = F.floor(F.col("price") / _PRICE_BUCKET_WIDTH)
    return exact_quantiles(
        histogram, ["category"], "price", QUARTILES, block=price_bucket
    )


def paid_price_quartiles(listings: DataFrame) -> DataFrame:
    """Compute the range and exact quartiles of paid prices per category, without interpolation."""
    histogram = pricing.get_paid_listings(listings).groupBy("category", "price").count()
    return _compute_quartiles(histogram).withColumnRenamed("count", "paid_apps")


def paid_price_outliers(listings: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Return paid apps priced above their category's upper fence, and its mean excluding them.

    The upper (Tukey) fence is ``Q3 + iqr_multiplier * IQR``.
    """
    paid_listings = pricing.get_paid_listings(listings)
    histogram = paid_listings.groupBy("category", "price").count()
    q1, q3 = F.col("q1_price"), F.col("q3_price")
    upper_fence = (
        (q3 + iqr_multiplier * (q3 - q1)).try_cast(DECIMAL_18_2).alias("fence")
    )
    total_price = F.sum(F.col("price") * F.col("count"))
    inlier_stats = (
        lookup_join(
            histogram,
            _compute_quartiles(histogram).select("category", upper_fence),
            ["category"],
        )
        .filter(F.col("price") <= F.col("fence"))
        .groupBy("category", "fence")
        .agg(rounded_mean(total_price, F.sum("count")).alias("avg_without_outliers"))
    )
    # Materialize the stats so Spark knows their size and can join without shuffling the listings.
    return (
        lookup_join(paid_listings, materialize(inlier_stats), ["category"])
        .filter(F.col("price") > F.col("fence"))
        .groupBy("category", "app", "price", "fence", "avg_without_outliers")
        .agg(F.count("*").alias("listings"))
        .select("category", "app", "price", "listings", "fence", "avg_without_outliers")
    )


def category_revenue_leaders(listings: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each category's top paid apps by revenue (price * installs), with revenue shares."""
    installs = parse_installs(max_digits=_MAX_INSTALL_DIGITS)
    revenue = F.col("price") * installs.cast(f"decimal({_MAX_INSTALL_DIGITS},0)")
    app_revenue = (
        pricing.get_paid_listings(listings)
        .groupBy("category", "app")
        .agg(F.max(revenue).cast("decimal(38,2)").alias("revenue"))
        .filter(F.col("revenue").isNotNull())
    )
    category_totals = app_revenue.groupBy("category").agg(
        F.sum("revenue").cast("double").alias("total")
    )
    revenue_share = F.try_divide(F.col("revenue").cast("double"), "total")
    return (
        top_per_group(
            app_revenue, ["category"], [F.desc("revenue"), F.asc("app")], top_n
        )
        .join(category_totals, "category")
        .select(
            "category", "place", "app", "revenue", revenue_share.alias("revenue_share")
        )
    )


def query_category_pricing_distinct_apps(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return category pricing over deduplicated apps."""
    return compute_category_pricing_distinct_apps(read_table(spark, data_dir, "apps"))


def query_pricing_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pricing by category and content rating, with all subtotals."""
    return pricing_cube(read_table(spark, data_dir, "apps"))


def query_genre_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return free and paid app counts and the mean paid price per genre."""
    return genre_pricing(read_table(spark, data_dir, "apps"))


def query_paid_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact quartiles and range of paid prices per category."""
    return paid_price_quartiles(read_table(spark, data_dir, "apps"))


def query_paid_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's high-price outliers and its mean price excluding them."""
    return paid_price_outliers(read_table(spark, data_dir, "apps"))


def query_category_revenue_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five paid apps per category by revenue (price * installs)."""
    return category_revenue_leaders(read_table(spark, data_dir, "apps"))

"""Review and sentiment metrics by app, category and content rating."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.listing_fields import parse_stars
from storelens.functions.numbers import POLARITY_SUM_TYPE
from storelens.functions.text import clean_key, empty_if_null
from storelens.operators import pricing, sentiment
from storelens.operators.ranking import top_per_group
from storelens.operators.sentiment import (
    STANDARD_SENTIMENT,
    SentimentRules,
    avg_polarity,
)
from storelens.sources.tables import read_table, read_tables


def compute_app_review_stats(reviews: DataFrame) -> DataFrame:
    """Compute each app's review count and the count, sum and mean of its valid polarities."""
    total = F.coalesce("total_polarity", F.lit(0).cast(POLARITY_SUM_TYPE)).alias(
        "total_polarity"
    )
    return (
        sentiment.parse_reviews(reviews)
        .groupBy("app")
        .agg(F.count("*").alias("all_reviews"), *sentiment.polarity_aggs())
        .select("app", "all_reviews", "valid_reviews", total, avg_polarity())
    )


def build_category_scorecard(
    listings: DataFrame, reviews: DataFrame, rules: SentimentRules = STANDARD_SENTIMENT
) -> DataFrame:
    """Return pricing metrics and the number of well-liked apps for each category."""
    well_liked_counts = (
        sentiment.well_liked_apps(listings, reviews, rules).groupBy("category").count()
    )
    totals = pricing.compute_category_totals(listings)
    return totals.join(well_liked_counts, "category", "left").select(
        "category",
        *pricing.pricing_metrics(),
        F.zeroifnull("count").alias("well_liked_apps"),
    )


def compute_sentiment_by_audience_and_pricing(
    listings: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute review coverage and mean polarity by content rating and pricing (free or paid)."""
    app_segments = listings.select(
        clean_key("app").alias("app"),
        empty_if_null("content_rating").alias("content_rating"),
        F.when(pricing.is_paid(), pricing.PAID)
        .otherwise(pricing.FREE)
        .alias("pricing"),
    ).distinct()
    totals = (
        app_segments.join(sentiment.compute_review_totals(reviews), "app", "left")
        .groupBy("content_rating", "pricing")
        .agg(
            F.count("*").alias("n_apps"),
            F.count("valid_reviews").alias("reviewed_apps"),
            *sentiment.polarity_merge_aggs(),
        )
    )
    return (
        totals.fillna({"valid_reviews": 0})
        .select("*", avg_polarity())
        .drop("total_polarity")
    )


def top_apps_per_category(
    listings: DataFrame,
    reviews: DataFrame,
    top_n: int = 10,
    min_reviews: int = STANDARD_SENTIMENT.min_reviews,
) -> DataFrame:
    """Return the top N apps per category, regardless of content rating.

    Apps are ranked by rounded mean polarity, then by valid review count.
    """
    candidates = (
        sentiment.compute_review_totals(reviews)
        .filter(F.col("valid_reviews") >= min_reviews)
        .select("app", "valid_reviews", avg_polarity())
        .join(sentiment.resolve_app_categories(listings), "app")
    )
    order_by = [F.desc("avg_polarity"), F.desc("valid_reviews"), F.asc("app")]
    return top_per_group(candidates, ["category"], order_by, top_n).select(
        "category", "place", "app", "valid_reviews", "avg_polarity"
    )


def compute_rating_polarity_correlation(
    listings: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute the Pearson correlation of apps' max star rating and mean polarity per category.

    The correlation is null if either variable is constant within the category.
    """
    app_ratings = (
        listings.groupBy(clean_key("app").alias("app"))
        .agg(sentiment.min_category(), F.max(parse_stars()).alias("stars"))
        .dropna()
    )
    app_polarities = sentiment.compute_review_totals(reviews).select(
        "app", avg_polarity().cast("double").alias("polarity")
    )
    has_variance = (F.min("stars") < F.max("stars")) & (
        F.min("polarity") < F.max("polarity")
    )
    stddev_product = F.stddev_pop("stars") * F.stddev_pop("polarity")
    correlation = F.when(
        has_variance, F.covar_pop("stars", "polarity") / stddev_product
    )
    return (
        app_ratings.join(app_polarities, "app")
        .groupBy("category")
        .agg(
            F.count("*").alias("n_apps"),
            F.avg("stars").alias("avg_rating"),
            correlation.alias("correlation"),
        )
    )


def query_app_review_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review counts and total and mean polarity for each reviewed app."""
    return compute_app_review_stats(read_table(spark, data_dir, "app_reviews"))


def query_category_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a per-category summary of the pricing and well-liked reports."""
    return build_category_scorecard(
        *read_tables(spark, data_dir, "apps", "app_reviews")
    )


def query_sentiment_by_audience_and_pricing(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Compare the sentiment of free and paid apps for each content rating."""
    return compute_sentiment_by_audience_and_pricing(
        *read_tables(spark, data_dir, "apps", "app_reviews")
    )


def query_top_apps_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten apps by mean polarity in each category."""
    return top_apps_per_category(*read_tables(spark, data_dir, "apps", "app_reviews"))


def query_rating_polarity_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between star ratings and review polarity per category."""
    return compute_rating_polarity_correlation(
        *read_tables(spark, data_dir, "apps", "app_reviews")
    )

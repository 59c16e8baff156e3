"""Eligibility diagnostics and sensitivity analysis for the well-liked report."""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.numbers import rounded_mean_or_zero, total_for_mean
from storelens.functions.text import clean_key, fingerprint, empty_if_null
from storelens.operators import sentiment
from storelens.operators.name_matching import match_closest_names
from storelens.operators.sentiment import (
    STANDARD_SENTIMENT,
    SentimentRules,
    avg_polarity,
)
from storelens.sources.tables import read_table, read_tables
from storelens.workspace import materialize

REVIEW_THRESHOLDS = (10, 25, 50, 100, 200)
POLARITY_THRESHOLDS = tuple(map(Decimal, ("0.0", "0.1", "0.2", "0.3", "0.4", "0.5")))

# Z-score for a two-sided 95% confidence interval.
Z_95 = 1.96


def pick_app_category(
    listings: DataFrame, rules: SentimentRules = STANDARD_SENTIMENT
) -> DataFrame:
    """Resolve each app's report category, with counts that reveal conflicting listings."""
    is_eligible = F.col("choice").isNotNull()
    row_count = F.col("count")
    return (
        listings.groupBy(rules.app(), rules.eligible_category().alias("choice"))
        .count()
        .groupBy("app")
        .agg(
            F.min("choice").alias("category"),
            F.count("choice").alias("n_categories"),
            F.sum(F.when(is_eligible, row_count).otherwise(0)).alias("eligible_rows"),
            F.sum(F.when(is_eligible, 0).otherwise(row_count)).alias("other_rows"),
        )
        .filter(F.col("category").isNotNull())
    )


def app_sentiment_verdicts(
    listings: DataFrame, reviews: DataFrame, rules: SentimentRules = STANDARD_SENTIMENT
) -> DataFrame:
    """Label each listed or reviewed app with the first report rule it fails, or ``qualifies``."""
    listed = listings.groupBy(rules.app()).agg(
        F.min(rules.eligible_category()).alias("category"),
        F.bool_or(rules.suits_audience()).alias("suits_audience"),
    )
    reviews_by_app = sentiment.parse_reviews(reviews, rules).groupBy("app")
    apps = listed.join(reviews_by_app.agg(*sentiment.polarity_aggs()), "app", "full")
    verdict = (
        F.when(F.col("suits_audience").isNull(), "unlisted")
        .when(~F.col("suits_audience"), "not_everyone")
        .when(F.col("category").isNull(), "no_category")
        .when(~rules.enough_reviews(), "too_few_reviews")
        .when(rules.warm_enough(), "qualifies")
        .otherwise("low_polarity")
    )
    return apps.fillna({"valid_reviews": 0}).select(
        "app", "category", "valid_reviews", avg_polarity(), verdict.alias("verdict")
    )


def _count_apps_by_threshold(
    listings: DataFrame,
    reviews: DataFrame,
    review_thresholds: Sequence[int],
    polarity_thresholds: Sequence[Decimal],
) -> DataFrame:
    """Count apps and their valid reviews by content rating and highest thresholds met."""
    count = F.col("valid_reviews")
    total = F.col("total_polarity")
    review_thresholds_met = [
        F.when(count >= threshold, threshold) for threshold in review_thresholds
    ]
    polarity_thresholds_met = [
        F.when(total >= total_for_mean(threshold, count), threshold)
        for threshold in polarity_thresholds
    ]
    content_rating = empty_if_null("content_rating").alias("content_rating")
    return (
        listings.groupBy(clean_key("app").alias("app"), content_rating)
        .agg(F.bool_or(clean_key("category") != "").alias("has_category"))
        .join(sentiment.compute_review_totals(reviews), "app", "left")
        .groupBy(
            "content_rating",
            "has_category",
            F.array_max(F.array(*review_thresholds_met)).alias("reviews_reached"),
            F.array_max(F.array(*polarity_thresholds_met)).alias("polarity_reached"),
        )
        .agg(F.count("*").alias("n_apps"), F.sum(count).alias("valid_reviews"))
    )


def sentiment_threshold_sweep(
    listings: DataFrame,
    reviews: DataFrame,
    review_thresholds: Sequence[int] = REVIEW_THRESHOLDS,
    polarity_thresholds: Sequence[Decimal] = POLARITY_THRESHOLDS,
) -> DataFrame:
    """Count qualifying apps and their reviews for each content rating and threshold pair.

    Apps are pre-aggregated, so only a few rows of counts are exploded across the threshold grid.
    """
    counts = _count_apps_by_threshold(
        listings, reviews, review_thresholds, polarity_thresholds
    )
    qualifies = (
        F.col("has_category")
        & (F.col("reviews_reached") >= F.col("min_reviews"))
        & (F.col("polarity_reached") >= F.col("min_polarity"))
    )
    scale = max(-threshold.as_tuple().exponent for threshold in polarity_thresholds)
    polarities = F.lit(list(polarity_thresholds)).cast(
        f"array<decimal({scale + 1},{scale})>"
    )
    qualifying_aggs = [
        F.sum(F.when(qualifies, F.col(name)).otherwise(0)).alias(name)
        for name in ("n_apps", "valid_reviews")
    ]
    return (
        counts.withColumn("min_reviews", F.explode(F.lit(list(review_thresholds))))
        .withColumn("min_polarity", F.explode(polarities))
        .groupBy("content_rating", "min_reviews", "min_polarity")
        .agg(*qualifying_aggs)
    )


def _verdict_aggs(prefix: str, rules: SentimentRules) -> list[Column]:
    """Build aggregates for an app's review count, mean polarity and pass flag under ``rules``."""
    count = F.count(rules.polarity())
    total = F.sum(rules.polarity())
    return [
        count.alias(f"{prefix}_reviews"),
        rounded_mean_or_zero(total, count).alias(f"{prefix}_mean"),
        rules.passes(count, total).alias(f"{prefix}_passes"),
    ]


def find_sentiment_rule_disagreements(
    listings: DataFrame, reviews: DataFrame, rules: SentimentRules = STANDARD_SENTIMENT
) -> DataFrame:
    """Find apps that differ between the standard (``score_``) and rounded (``label_``) reports."""
    label_rules = dataclasses.replace(rules, require_label=True, round_before_test=True)
    verdicts = reviews.groupBy(rules.app()).agg(
        *_verdict_aggs("score", rules), *_verdict_aggs("label", label_rules)
    )
    passes_either = F.col("score_passes") | F.col("label_passes")
    has_mismatch = (
        (F.col("score_passes") != F.col("label_passes"))
        | (F.col("score_reviews") != F.col("label_reviews"))
        | (F.col("score_mean") != F.col("label_mean"))
    )
    eligible_apps = sentiment.get_eligible_apps(listings, rules).select("app")
    return verdicts.filter(passes_either & has_mismatch).join(eligible_apps, "app")


def compute_deduplicated_app_sentiment(
    listings: DataFrame, reviews: DataFrame, rules: SentimentRules = STANDARD_SENTIMENT
) -> DataFrame:
    """Compute the well-liked apps after deduplicating reviews."""
    raw_fields = ["sentiment", "sentiment_polarity", "sentiment_subjectivity"]
    deduped = reviews.groupBy(
        rules.app(), fingerprint("translated_review"), *raw_fields
    ).count()
    totals = (
        sentiment.valid_reviews(deduped, rules)
        .groupBy("app")
        .agg(
            *sentiment.polarity_aggs(),
            F.sum(F.col("count") - 1).alias("repeats_removed"),
        )
    )
    return (
        totals.filter(rules.passes())
        .join(sentiment.get_eligible_apps(listings, rules), "app")
        .select("app", "category", "valid_reviews", avg_polarity(), "repeats_removed")
    )


def app_sentiment_with_matched_names(
    listings: DataFrame, reviews: DataFrame, rules: SentimentRules = STANDARD_SENTIMENT
) -> DataFrame:
    """Compute the well-liked apps after fuzzy-matching misspelt app names in reviews to listings.

    ``recovered_reviews`` is the number of valid reviews an app gains from these matches.
    """
    totals = materialize(sentiment.compute_review_totals(reviews, rules))
    listed = listings.select(rules.app()).distinct().filter(F.col("app") != "")
    orphans = (
        totals.filter(F.col("app") != "").select("app").join(listed, "app", "left_anti")
    )
    recovered_count = F.when(
        F.col("match").isNotNull(), F.col("valid_reviews")
    ).otherwise(0)
    return (
        totals.join(
            match_closest_names(materialize(orphans), listed, "app"), "app", "left"
        )
        .groupBy(F.coalesce("match", "app").alias("app"))
        .agg(
            *sentiment.polarity_merge_aggs(),
            F.sum(recovered_count).alias("recovered_reviews"),
        )
        .filter(rules.passes())
        .join(sentiment.get_eligible_apps(listings, rules), "app")
        .select("app", "category", "valid_reviews", avg_polarity(), "recovered_reviews")
    )


def compute_app_polarity_confidence(
    reviews: DataFrame,
    rules: SentimentRules = STANDARD_SENTIMENT,
    z_score: float = Z_95,
) -> DataFrame:
    """Compute a confidence interval for the mean polarity of each app with enough valid reviews."""
    mean = F.col("total_polarity").cast("double") / F.col("valid_reviews")
    margin = z_score * F.col("deviation") / F.sqrt("valid_reviews")
    return (
        sentiment.parse_reviews(reviews, rules)
        .groupBy("app")
        .agg(*sentiment.polarity_aggs(), F.stddev_samp("polarity").alias("deviation"))
        .filter(rules.enough_reviews())
        .select(
            "app",
            "valid_reviews",
            avg_polarity(),
            (mean - margin).alias("lower_bound"),
            (mean + margin).alias("upper_bound"),
        )
    )


def query_pick_app_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resolved category and listing conflict counts for each app rated Everyone."""
    return pick_app_category(read_table(spark, data_dir, "apps"))


def query_app_sentiment_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each app qualifies for the well-liked report, or why it is excluded."""
    return app_sentiment_verdicts(*read_tables(spark, data_dir, "apps", "app_reviews"))


def query_sentiment_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of the well-liked report for each content rating and threshold pair."""
    return sentiment_threshold_sweep(
        *read_tables(spark, data_dir, "apps", "app_reviews")
    )


def query_sentiment_rule_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return apps that differ between the standard and rounded well-liked reports."""
    return find_sentiment_rule_disagreements(
        *read_tables(spark, data_dir, "apps", "app_reviews")
    )


def query_app_sentiment_without_repeats(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return the well-liked apps after deduplicating reviews."""
    return compute_deduplicated_app_sentiment(
        *read_tables(spark, data_dir, "apps", "app_reviews")
    )


def query_app_sentiment_with_matched_names(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return the well-liked apps after fuzzy-matching misspelt app names in reviews to listings."""
    return app_sentiment_with_matched_names(
        *read_tables(spark, data_dir, "apps", "app_reviews")
    )


def query_app_polarity_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 95% confidence interval for each app's mean polarity."""
    return compute_app_polarity_confidence(read_table(spark, data_dir, "app_reviews"))

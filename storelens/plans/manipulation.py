"""Detect signs of purchased or copied reviews, which would distort the well-liked report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.numbers import rounded_mean
from storelens.functions.text import (
    MISSING_VALUE,
    clean_key,
    fingerprint,
    trimmed,
    words,
)
from storelens.functions.times import utc_date
from storelens.operators import sentiment, suspicion
from storelens.operators.components import connected_components
from storelens.operators.sentiment import STANDARD_SENTIMENT, SentimentRules
from storelens.operators.skew import with_group_totals
from storelens.sources.tables import read_table, read_tables
from storelens.workspace import materialize

_SIGNALS = (
    suspicion.storms,
    suspicion.regular_gaps,
    suspicion.repeated_wording,
    suspicion.uniform_scores,
)

# Total evidence, in natural log units, at which the suspicion score is 0.5.
_HALF_SCORE_EVIDENCE = 20.0


def find_copied_review_groups(reviews: DataFrame, min_length: int = 200) -> DataFrame:
    """Find the connected components of apps linked by identical long reviews.

    Apps that share a text are linked to the one with the minimum name rather than pairwise, so the
    number of edges per text is linear in the number of apps.
    """
    text = trimmed("translated_review")
    app_fingerprints = materialize(
        reviews.filter(F.octet_length("translated_review") >= min_length)
        .filter((F.length(text) >= min_length) & (clean_key("app") != ""))
        .select(clean_key("app").alias("node"), fingerprint(text).alias("text"))
        .distinct()
    )
    edges = with_group_totals(
        app_fingerprints, ["text"], [F.min("node").alias("other")], spread_by="node"
    )
    components = connected_components(edges).toDF("app", "group_app")
    size_aggs = [F.count("*").alias("group_size")]
    components_with_size = with_group_totals(
        components, ["group_app"], size_aggs, spread_by="app"
    )
    return components_with_size.select("app", "group_app", "group_size")


def _compute_peak_day_stats(reviews: DataFrame) -> DataFrame:
    """Return each app's totals, its busiest day as ``peak``, and its totals excluding that day."""
    daily_stats = reviews.groupBy("app", utc_date("posted_at").alias("day")).agg(
        F.count("*").alias("n_reviews"),
        F.count("posted_at").alias("dated"),
        *sentiment.polarity_aggs(),
    )
    app_stats = daily_stats.groupBy("app").agg(
        F.sum("n_reviews").alias("n_reviews"),
        *sentiment.polarity_merge_aggs(),
        F.max(F.struct("dated", "day", "valid_reviews", "total_polarity")).alias(
            "peak"
        ),
    )
    off_peak_cols = {
        "off_peak_reviews": F.col("valid_reviews") - F.col("peak.valid_reviews"),
        "off_peak_total": F.col("total_polarity") - F.zeroifnull("peak.total_polarity"),
    }
    return app_stats.withColumns(off_peak_cols)


def compute_suspicious_review_scores(
    listings: DataFrame, feed: DataFrame, rules: SentimentRules = STANDARD_SENTIMENT
) -> DataFrame:
    """Score each app in the review feed from 0 to 1 by how anomalous its reviews are.

    Five signals are summed: *timing*, bursts of reviews in certain hours or days; *polarity*,
    different sentiment during those bursts; *regularity*, evenly spaced reviews; *wording*, texts
    of any length that repeat more often than elsewhere; and *uniformity*, scores that repeat more
    often than elsewhere. The score ranks apps for inspection and is not a probability.

    ``peak_decides_report`` flags apps that would enter or leave a well-liked report built from the
    feed if their busiest day were excluded.
    """
    n_words = F.size("words").alias("n_words")
    text_hash = F.when(F.size("words") > 0, F.xxhash64("words")).alias("wording")
    reviews = materialize(
        sentiment.parse_reviews(feed)
        .withColumn("words", words(F.nullif("translated_review", F.lit(MISSING_VALUE))))
        .select("review_id", "app", "posted_at", "polarity", text_hash, n_words)
        .distinct()
    )
    app_signals = reduce(
        lambda acc, signal: acc.join(signal(reviews), "app", "left"),
        _SIGNALS,
        _compute_peak_day_stats(reviews),
    )
    evidence_cols = [name for name in app_signals.columns if name.endswith("_evidence")]
    total_evidence = sum(map(F.col, evidence_cols))
    peak_changes_outcome = rules.passes() != rules.passes(
        "off_peak_reviews", "off_peak_total"
    )
    return (
        app_signals.fillna(0, [*evidence_cols, "repeated_reviews"])
        .join(sentiment.get_eligible_apps(listings, rules), "app", "left")
        .select(
            "app",
            (total_evidence / (total_evidence + _HALF_SCORE_EVIDENCE)).alias("score"),
            *evidence_cols,
            "n_reviews",
            "repeated_reviews",
            F.col("peak.day").alias("peak_day"),
            F.col("peak.dated").alias("peak_reviews"),
            rounded_mean("total_polarity", "valid_reviews").alias("avg_polarity"),
            rounded_mean("off_peak_total", "off_peak_reviews").alias(
                "avg_polarity_off_peak"
            ),
            (F.col("category").isNotNull() & peak_changes_outcome).alias(
                "peak_decides_report"
            ),
        )
    )


def query_copied_review_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of apps that share identical long reviews."""
    return find_copied_review_groups(read_table(spark, data_dir, "app_reviews"))


def query_suspicious_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each app for review manipulation based on review timing, text and polarity."""
    return compute_suspicious_review_scores(
        *read_tables(spark, data_dir, "apps", "review_feed")
    )

"""Review text analysis: highlights, term polarity, complaint terms and app similarity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.columns import evaluate_once
from storelens.functions.text import clean_key, has_terms, review_terms, review_text
from storelens.operators import sentiment
from storelens.operators.neighbours import find_nearest_neighbours
from storelens.operators.ranking import top_per_group
from storelens.operators.skew import lookup_join_by_frequency
from storelens.operators.term_counts import NO_TERM, count_terms
from storelens.sources.tables import read_table
from storelens.workspace import materialize


def get_app_review_highlights(reviews: DataFrame) -> DataFrame:
    """Return the full text of each app's most positive and most negative review.

    Ties are broken by longest text, then by lexicographic order.
    """

    def min_review_by(sort_key: Column) -> Column:
        return F.min(F.struct(sort_key.alias("rank"), "shortness", "text"))

    reviews_with_text = (
        sentiment.valid_reviews(reviews)
        .withColumn("text", evaluate_once(review_text()))
        .filter(F.col("text").isNotNull())
        .select("app", "polarity", "text", (-F.length("text")).alias("shortness"))
    )
    highlights = reviews_with_text.groupBy("app").agg(
        F.count("*").alias("n_reviews"),
        min_review_by(-F.col("polarity")).alias("best"),
        min_review_by(F.col("polarity")).alias("worst"),
    )
    return highlights.select(
        "app",
        "n_reviews",
        F.col("best.text").alias("best_text"),
        (-F.col("best.rank")).alias("best_polarity"),
        F.col("worst.text").alias("worst_text"),
        F.col("worst.rank").alias("worst_polarity"),
    )


def review_term_polarity(reviews: DataFrame, min_reviews: int = 50) -> DataFrame:
    """Compute the valid review count, app count and mean polarity of each frequent term."""
    return (
        sentiment.valid_reviews(reviews)
        .select("app", "polarity", F.explode(review_terms()).alias("term"))
        .groupBy("term", "app")
        .agg(*sentiment.polarity_aggs())
        .groupBy("term")
        .agg(*sentiment.polarity_merge_aggs(), F.count("*").alias("n_apps"))
        .filter(F.col("valid_reviews") >= min_reviews)
        .select(
            "term",
            F.col("valid_reviews").alias("n_reviews"),
            "n_apps",
            sentiment.avg_polarity(),
        )
    )


def _count_terms(
    reviews: DataFrame, min_reviews: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Count reviews per app and per (app, term), for apps with at least ``min_reviews``."""
    n_reviews = F.count("*").alias("n_reviews")
    review_counts = reviews.groupBy("app").agg(n_reviews)
    apps = materialize(review_counts.filter(F.col("n_reviews") >= min_reviews))
    tokenized = reviews.select("app", review_terms().alias("terms"))
    return apps, count_terms(tokenized, apps, [], [n_reviews]).filter(
        F.col("term") != NO_TERM
    )


def _with_tf_idf(term_counts: DataFrame, n_apps: int, output_col: str) -> DataFrame:
    """Add a TF-IDF weight column, treating each of the ``n_apps`` apps as one document."""
    doc_freq = materialize(term_counts.groupBy("term").agg(F.count("*").alias("reach")))
    joined = lookup_join_by_frequency(term_counts, doc_freq, "term", "reach")
    tf_idf = F.col("n_reviews") * F.log(F.lit(n_apps) / F.col("reach"))
    return joined.withColumn(output_col, tf_idf).drop("reach")


def app_complaint_terms(
    reviews: DataFrame, top_n: int = 5, min_complaints: int = 10
) -> DataFrame:
    """Return the top N terms in each app's negative reviews, ranked by TF-IDF."""
    complaints = sentiment.valid_reviews(reviews).filter(F.col("polarity") < 0)
    apps, term_counts = _count_terms(complaints)
    scored = _with_tf_idf(term_counts, apps.count(), "score")
    # Round so that floating-point error in the logarithm does not break ties between equal scores.
    order_by = [F.round("score", 6).desc(), F.asc("term")]
    return (
        top_per_group(scored, ["app"], order_by, top_n)
        .join(apps.filter(F.col("n_reviews") >= min_complaints).select("app"), "app")
        .select("app", "place", "term", "n_reviews", "score")
    )


def find_similar_apps_by_reviews(
    reviews: DataFrame, top_n: int = 5, min_reviews: int = 50, approx_ratio: float = 0.9
) -> DataFrame:
    """Find each app's nearest neighbours by cosine similarity of review TF-IDF vectors.

    Only apps with at least ``min_reviews`` reviews containing terms are compared. The returned
    similarities are exact and sum to at least ``approx_ratio`` times the optimal sum.
    """
    reviews_with_terms = reviews.filter(has_terms()).withColumn("app", clean_key("app"))
    apps, term_counts = _count_terms(reviews_with_terms, min_reviews)
    weights = _with_tf_idf(term_counts, apps.count(), "weight")
    neighbours = find_nearest_neighbours(
        apps.select(F.col("app").alias("item")),
        weights.select(
            F.col("app").alias("item"), F.col("term").alias("feature"), "weight"
        ),
        top_n,
        approx_ratio,
    )
    return neighbours.select(
        F.col("item").alias("app"),
        "place",
        F.col("other").alias("similar_app"),
        "similarity",
    )


def query_app_review_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text of each app's most positive and most negative review."""
    return get_app_review_highlights(read_table(spark, data_dir, "app_reviews"))


def query_review_term_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review count, app count and mean polarity of each frequent term."""
    return review_term_polarity(read_table(spark, data_dir, "app_reviews"))


def query_app_complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five TF-IDF terms in each app's negative reviews."""
    return app_complaint_terms(read_table(spark, data_dir, "app_reviews"))


def query_similar_apps_by_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar apps by review text for each app with enough reviews."""
    return find_similar_apps_by_reviews(read_table(spark, data_dir, "app_reviews"))

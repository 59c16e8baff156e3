"""Data quality checks for missing values, inconsistent labels and unmatched join keys."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.text import (
    MISSING_VALUE,
    clean_key,
    fingerprint,
    is_padded,
    empty_if_null,
)
from storelens.operators.name_matching import match_closest_names
from storelens.operators.sentiment import parse_reviews
from storelens.sources.tables import read_table, read_tables
from storelens.workspace import materialize

# Expected sentiment label for each polarity sign.
EXPECTED_LABELS = {
    "positive": "Positive",
    "negative": "Negative",
    "zero": "Neutral",
    "invalid": MISSING_VALUE,
}

# Fingerprint size in bytes. Hashing values shorter than this would not save space.
_FINGERPRINT_BYTES = 32


def _value_counts(table_name: str, df: DataFrame) -> DataFrame:
    """Return value counts and profiling attributes, with at least one row per column.

    Long values are profiled before the shuffle, so only their fingerprints are shuffled.
    """
    column_names = F.lit(df.columns)
    value = F.col("value")
    is_long = F.octet_length(value) >= _FINGERPRINT_BYTES
    profile_cols = [
        F.when(is_long, fingerprint(value))
        .otherwise(value.cast("binary"))
        .alias("identity"),
        F.length(value).alias("length"),
        value.isin(MISSING_VALUE, "NaN").alias("is_nan"),
        is_padded(value).alias("is_padded"),
    ]
    unpivoted = df.select(F.posexplode(F.array(*df.columns)).alias("position", "value"))
    placeholders = df.sparkSession.range(len(df.columns), numPartitions=1).select(
        F.col("id").cast("int").alias("position"), F.lit(0).alias("count")
    )
    counts = unpivoted.groupBy("position", *profile_cols).count()
    return counts.unionByName(placeholders, allowMissingColumns=True).withColumns(
        {
            "table_name": F.lit(table_name),
            "column_name": F.get(column_names, "position"),
        }
    )


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute null, ``nan``, padded and exact distinct counts and max length per string column.

    Each table is scanned once.
    """
    counts = reduce(
        DataFrame.unionByName, (_value_counts(*table) for table in tables.items())
    )
    conditions = {
        "total_rows": F.lit(True),
        "null_values": F.col("identity").isNull(),
        "nan_values": F.col("is_nan"),
        "padded_values": F.col("is_padded"),
    }
    count_aggs = [
        F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    ]
    return counts.groupBy("table_name", "column_name").agg(
        *count_aggs,
        F.count("identity").alias("distinct_values"),
        F.max("length").cast("bigint").alias("max_length"),
    )


def compute_review_label_consistency(reviews: DataFrame) -> DataFrame:
    """Count reviews and apps by sentiment label and polarity sign, and flag whether they agree."""
    polarity = F.col("polarity")
    sign = (
        F.when(polarity.isNull(), "invalid")
        .when(polarity > 0, "positive")
        .when(polarity < 0, "negative")
        .otherwise("zero")
    )
    expected = F.create_map(
        *[F.lit(text) for pair in EXPECTED_LABELS.items() for text in pair]
    )
    return (
        parse_reviews(reviews)
        .groupBy(empty_if_null("sentiment").alias("label"), sign.alias("polarity_sign"))
        .agg(F.count("*").alias("n_reviews"), F.count_distinct("app").alias("n_apps"))
        .withColumn("agrees", F.col("label") == expected[F.col("polarity_sign")])
    )


def match_orphan_names(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Fuzzy-match each reviewed app without a listing to a listed name within one edit, if any."""
    app_key = clean_key("app").alias("app")
    listed = listings.select(app_key).distinct().filter(F.col("app") != "")
    reviewed = (
        reviews.groupBy(app_key)
        .agg(F.count("*").alias("n_reviews"))
        .filter(F.col("app") != "")
    )
    orphans = materialize(reviewed.join(listed, "app", "left_anti"))
    return orphans.join(
        match_closest_names(orphans, listed, "app"), "app", "left"
    ).select("app", "n_reviews", F.col("match").alias("matched_app"), "distance")


def query_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the listings and reviews tables."""
    table_names = ("apps", "app_reviews")
    return column_profile(
        {name: read_table(spark, data_dir, name) for name in table_names}
    )


def query_review_label_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where sentiment labels and polarity scores disagree, or only one is missing."""
    return compute_review_label_consistency(read_table(spark, data_dir, "app_reviews"))


def query_orphan_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviewed app names that have no listing, each with its closest match, if any."""
    return match_orphan_names(*read_tables(spark, data_dir, "apps", "app_reviews"))

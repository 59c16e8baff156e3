"""Tests for review term counts and frequency-based lookup joins."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from storelens.functions.text import has_terms, review_terms
from storelens.operators import skew, term_counts
from tests.building import create_df
from tests.comparing import assert_rows


def test_has_terms_is_consistent_with_review_terms(spark):
    texts = [None, "", "nan", " nan", "NaN", "4.5!", "İ", "画面", "𐐀", "̇", "ok"]
    reviews_df = create_df(spark, "translated_review string", zip(texts))
    for has_any_terms, terms in reviews_df.select(
        has_terms(), review_terms()
    ).collect():
        assert has_any_terms is bool(terms)


def test_count_terms_merges_partial_counts_for_skewed_app(spark, monkeypatch):
    monkeypatch.setattr(term_counts, "_REVIEWS_PER_PART", 10)
    rows = [("Busy", n % 2, ["good", f"w{n % 7}"]) for n in range(95)]
    rows += [("Quiet", 0, ["good"]), ("Quiet", 1, [])]
    schema = "app string, tone int, terms array<string>"
    reviews_df = spark.createDataFrame([*rows, ("Unwanted", 0, ["good"])], schema)
    apps_df = create_df(
        spark, "app string, n_reviews bigint", [("Busy", 95), ("Quiet", 2)]
    )
    expected = Counter(
        (app, tone, term)
        for app, tone, terms in rows
        for term in terms or [term_counts.NO_TERM]
    )
    result_df = term_counts.count_terms(
        reviews_df, apps_df, ["tone"], [F.count("*").alias("mentions")]
    )
    assert_rows(result_df, [(*key, count) for key, count in expected.items()])


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_by_frequency_also_matches_infrequent_keys(spark, monkeypatch, how):
    monkeypatch.setattr(skew, "_COMMON_KEYS", 3)
    df = spark.range(60).withColumn("key", F.col("id") % 12)
    lookup_df = spark.range(10).selectExpr("id AS key", "id div 2 AS frequency")
    result_df = skew.lookup_join_by_frequency(df, lookup_df, "key", "frequency", how)
    assert_rows(result_df, df.join(lookup_df, "key", how).collect())

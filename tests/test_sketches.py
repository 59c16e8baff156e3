"""Tests comparing sketch estimates with exact results, including inputs beyond sketch capacity."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from storelens import sql_fragments as sql
from storelens.incremental.reviewed_apps import (
    daily_sketch_table,
    run_reviewed_app_counts,
)
from storelens.plans import sketches
from tests.building import (
    create_df,
    listing,
    make_feed_review,
    review,
    utc,
    write_parquet_rows,
)
from tests.comparing import fetch_sql_rows


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_distinct_counts_per_category(spark, sample_dir):
    exact_counts = fetch_sql_rows(
        f"""SELECT category, count(*), count(DISTINCT app), count(DISTINCT text)
        FROM (SELECT app, {sql.trim("translated_review")} AS text FROM {sql.scored()})
        JOIN {sql.categories()} USING (app) WHERE text NOT IN ('', 'nan') GROUP BY 1 ORDER BY 1""",
        sample_dir,
    )
    actual = sorted(
        sketches.query_approx_category_distincts(spark, sample_dir).collect()
    )
    assert actual == [
        (category, n_rows, approx_count(n_apps), approx_count(n_texts))
        for category, n_rows, n_apps, n_texts in exact_counts
    ]


def test_distinct_text_count_deduplicates_across_apps(spark):
    reviews = [review(app, "nan", f"text {n}") for app in "AB" for n in range(40_000)]
    listings_df = create_df(spark, "apps", [listing("A"), listing("A"), listing("B")])
    result_df = sketches.approx_category_distincts(
        listings_df, create_df(spark, "app_reviews", reviews)
    )
    assert result_df.collect() == [("TOOLS", 80_000, 2, approx_count(40_000))]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_percentile_rank_error_is_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    scores_by_category = defaultdict(list)
    statement = f"SELECT category, polarity FROM {sql.valid_reviews()} JOIN {sql.categories()} USING (app)"
    for category, polarity in fetch_sql_rows(statement, data_dir):
        scores_by_category[category].append(float(polarity))
    actual = sketches.query_approx_polarity_quantiles(spark, data_dir).collect()
    assert len(actual) == len(scores_by_category) * len(sketches.PERCENTILES)
    for category, pct, count, polarity in actual:
        scores = scores_by_category[category]
        assert count == len(scores) and polarity in scores
        assert sum(score < polarity for score in scores) <= count * (pct + 1) / 100 + 1
        assert sum(score <= polarity for score in scores) >= count * (pct - 1) / 100 - 1


def test_most_reviewed_apps_finds_heavy_hitters_in_long_tailed_data(spark, settings):
    counts = Counter({"": 60_000, **{f"Mid {n}": n for n in range(60, 300, 3)}})
    counts.update(f"Tail {n}" for n in range(150_000))
    total = counts.total()
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    reviews_df = create_df(spark, "app string", zip(counts.elements())).repartition(3)
    actual = sketches.approx_most_reviewed_apps(reviews_df).collect()
    assert {app for app in counts if counts[app] >= total / 1000} <= {
        row.app for row in actual
    }
    for app, estimate, reported_total in actual:
        assert reported_total == total and counts[app] >= total / 2000
        assert estimate == pytest.approx(counts[app], abs=total / 4000)


def test_most_reviewed_apps_is_empty_for_empty_input(spark, empty_dir):
    assert sketches.query_approx_most_reviewed_apps(spark, empty_dir).collect() == []


def test_rolling_distinct_app_counts_with_overlapping_batches(spark, tmp_path, out):
    day_offsets = {
        utc("2025-01-01 23:59") + timedelta(days=n): n for n in (0, 1, 6, 7, 27, 28, 70)
    }
    apps_by_day = {
        day: {f"App {n * 900 + k}" for k in range(5000 if n < 70 else 1)}
        for day, n in day_offsets.items()
    }
    feed = [
        make_feed_review(0, app, day, "nan")
        for day in day_offsets
        for app in apps_by_day[day]
    ]
    feed.append(make_feed_review(0, "Undated", None))
    for name, batch in (("first", feed[:18_000]), ("second", feed[12_000:])):
        path = write_parquet_rows(tmp_path / f"{name}.parquet", "review_feed", batch)
        result_df = run_reviewed_app_counts(spark, path, str(out))

    def count_apps_in_window(end_day, window_days):
        return len(
            {
                app
                for day in day_offsets
                if 0 <= (end_day - day).days < window_days
                for app in apps_by_day[day]
            }
        )

    expected = [
        (
            day.date(),
            *[
                approx_count(count_apps_in_window(day, window_days))
                for window_days in (1, 7, 28)
            ],
        )
        for day in day_offsets
    ]
    assert sorted(result_df.collect()) == expected
    max_sketch_bytes = (
        daily_sketch_table(spark, str(out))
        .read()
        .agg(F.max(F.length("apps")))
        .first()[0]
    )
    assert max_sketch_bytes < 17_000

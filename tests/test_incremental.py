"""Test that incremental tables converge despite out-of-order, replayed or interrupted batches."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from storelens.incremental import expected_sql
from storelens.incremental.batches import split_into_batches
from storelens.incremental.current_catalog import Catalog
from storelens.incremental.history import ListingHistory
from storelens.incremental.monthly_pricing import run_pricing_refresh
from storelens.incremental.report_changes import compare_reports
from storelens.incremental.review_totals import ReviewTotals, run_review_totals_merge
from storelens.sources.tables import read_table
from tests.building import (
    create_df,
    listing,
    update,
    utc,
    write_lines,
    write_parquet_rows,
)
from tests.comparing import assert_matches_sql, assert_rows

JAN, FEB, MAR = (utc(f"2025-0{month}-10") for month in (1, 2, 3))


@pytest.fixture
def updates(spark):
    return lambda *rows: create_df(spark, "app_updates", rows)


@pytest.mark.parametrize("column", ["review_id", "received_at"])
def test_batches_contain_each_row_exactly_once(spark, awkward_dir, column):
    feed_df = read_table(spark, awkward_dir, "review_feed")
    batches = split_into_batches(feed_df, column, 4)
    assert len(batches) == 4
    assert_rows(feed_df, [row for batch_df in batches for row in batch_df.collect()])


def test_stale_updates_do_not_overwrite_or_restore_listings(spark, updates, out):
    catalog = Catalog(spark, str(out))
    catalog.start(
        create_df(
            spark, "apps", map(listing, ["Gone", "Moved", "Moved", "Still", "Still"])
        )
    )
    newer_df = updates(
        update(1, "Gone", FEB, delisted=True), update(2, " Moved", FEB, category="NEW")
    )
    older_df = updates(update(3, "Gone", JAN), update(4, "Moved", JAN, category="OLD"))
    for batch_df in (newer_df, older_df, newer_df):
        catalog.merge(batch_df)
    expected = [("Moved", "NEW", 2), ("Still", "TOOLS", None), ("Still", "TOOLS", None)]
    assert_rows(
        Catalog(spark, str(out)).read().select("app", "category", "update_id"), expected
    )


def test_late_update_splits_validity_interval(spark, updates, out):
    history = ListingHistory(spark, str(out))
    history.merge(updates(update(1, "A", JAN), update(2, "A", MAR)))
    assert_rows(history.read().select("valid_from", "valid_to"), [(JAN, None)])
    history.merge(updates(update(3, "A", FEB, delisted=True)))
    assert_rows(
        history.read().select("valid_from", "valid_to"), [(JAN, FEB), (MAR, None)]
    )


def test_history_recovers_from_interrupted_merge(
    spark, awkward, awkward_dir, updates, out, stopping
):
    rows = awkward["app_updates"]
    with stopping("versions"):
        ListingHistory(spark, str(out)).merge(updates(*rows[:-10]))
    history = ListingHistory(spark, str(out))
    history.merge(updates(*rows[-20:]))
    assert_matches_sql(history.read(), expected_sql.LISTING_HISTORY, awkward_dir)


def test_totals_count_each_review_once_across_batches_and_interruptions(
    spark, awkward, awkward_dir, tmp_path, out, stopping
):
    feed = awkward["review_feed"]
    totals = ReviewTotals(spark, str(out))
    totals.start(read_table(spark, awkward_dir, "app_reviews"))
    totals.merge(create_df(spark, "review_feed", feed[:700]))
    with stopping("totals"):
        totals.merge(create_df(spark, "review_feed", feed[700:1400]))
    final_batch_path = write_parquet_rows(
        tmp_path / "rest.parquet", "review_feed", feed[:100] + feed[1200:]
    )
    merged_df = run_review_totals_merge(
        spark, "no longer there", final_batch_path, str(out), batches=1
    )
    assert_matches_sql(merged_df, expected_sql.REVIEW_TOTALS_MERGE, awkward_dir)


@pytest.mark.parametrize(
    ("kind", "table"), [(Catalog, "app_updates"), (ReviewTotals, "review_feed")]
)
def test_merge_requires_initialized_table(spark, out, kind, table):
    with pytest.raises(RuntimeError, match="start"):
        kind(spark, str(out)).merge(create_df(spark, table, []))


def test_rerunning_a_month_overwrites_only_that_month(spark, tmp_path, out):
    listings_path = write_parquet_rows(
        tmp_path / "apps.parquet", "apps", [listing("A")]
    )

    def run_refresh(category, **options):
        update_rows = [
            update(1, "A", JAN, category=category),
            update(2, "A", FEB, category=category),
        ]
        updates_path = write_parquet_rows(
            tmp_path / f"{category}.parquet", "app_updates", update_rows
        )
        return run_pricing_refresh(
            spark, listings_path, updates_path, str(out), **options
        )

    run_refresh("WRONG")
    snapshots_df = run_refresh("RIGHT", month=FEB.date()).select(
        "month_start", "category"
    )
    assert_rows(
        snapshots_df, [(date(2025, 1, 1), "WRONG"), (date(2025, 2, 1), "RIGHT")]
    )


def test_compare_reports_diffs_published_files(spark, out):
    reports = {
        "old": ['"A, ""1"""\tX, Y, 50, 0.30', "B\tX, 50, 0.40", "C\tX, 60, 0.50"],
        "new": ['"A, ""1"""\tX, Y, 51, 0.30', "C\tZ, 60, 0.50", "D\tX, 50, 0.40"],
    }
    for name, lines in reports.items():
        write_lines(out / name / "part-0", lines)
        write_lines(out / name / "_SUCCESS", [])
    low, high = Decimal("0.30"), Decimal("0.40")
    assert_rows(
        compare_reports(spark, str(out / "old"), str(out / "new")),
        [
            ('A, "1"', "changed", 50, low, 51, low),
            ("B", "left", 50, high, None, None),
            ("D", "entered", None, None, 50, high),
        ],
    )

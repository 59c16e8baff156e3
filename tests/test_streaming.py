"""Tests for streaming jobs across micro-batches, including recovery from mid-batch failures."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from storelens.sources.schemas import REVIEW_HEADER
from storelens.sources.tables import read_table, get_table_path
from storelens.streaming import (
    alerts,
    daily,
    expected_sql,
    exports,
    feed,
    update_reception,
)
from storelens.streaming.runner import TriggerConfig
from tests.building import (
    csv_line,
    listing,
    make_feed_review,
    review,
    update,
    utc,
    write_lines,
    write_parquet_rows,
)
from tests.comparing import assert_matches_sql, assert_rows

ONE_FILE_PER_TRIGGER = TriggerConfig(max_files=1)
NOON = utc("2025-03-01 12:00")


class LandingZone:
    """A streaming source directory. Each call writes one new input file."""

    def __init__(self, directory: Path, table: str) -> None:
        directory.mkdir()
        self.path = str(directory)
        self._table = table
        self._files = 0

    def __call__(self, rows: list) -> str:
        self._files += 1
        if self._table == "store_lines":
            write_lines(Path(self.path, f"{self._files}.csv"), [REVIEW_HEADER, *rows])
        else:
            write_parquet_rows(
                Path(self.path, f"{self._files}.parquet"), self._table, rows
            )
        return self.path


@pytest.fixture
def land_lines(tmp_path):
    return LandingZone(tmp_path / "lines", "store_lines")


@pytest.fixture
def land_reviews(tmp_path):
    return LandingZone(tmp_path / "feed", "review_feed")


@pytest.fixture
def land_updates(tmp_path):
    return LandingZone(tmp_path / "updates", "app_updates")


def delete_last_commit(output_dir):
    """Delete the latest checkpoint commit to simulate a crash just after a batch is written."""
    last_commit = max((output_dir / "_checkpoint/commits").glob("[0-9]"))
    for path in last_commit.parent.glob(f"*{last_commit.name}*"):
        path.unlink()


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (exports.run_stream_ingest, "app_reviews", expected_sql.STREAM_INGEST_MIXED),
        (
            exports.run_stream_category_pricing,
            "report",
            expected_sql.STREAM_CATEGORY_PRICING,
        ),
        (exports.run_stream_app_sentiment, "report", expected_sql.STREAM_APP_SENTIMENT),
    ],
    ids=["ingest", "pricing", "sentiment"],
)
def test_export_streams_resume_after_failure(
    spark, awkward, awkward_dir, land_lines, out, stopping, job, table, statement
):
    lines = [row["line"] for row in awkward["store_lines"]]
    for file_index in range(2):
        land_lines(lines[file_index::3])
    with stopping(table, batch_id=1):
        job(spark, land_lines.path, str(out), pace=ONE_FILE_PER_TRIGGER)
    assert_matches_sql(
        job(spark, land_lines(lines[2::3]), str(out)), statement, awkward_dir
    )


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (alerts.run_negative_alerts, "alerts", expected_sql.STREAM_NEGATIVE_ALERTS),
        (alerts.run_review_bursts, "bursts", expected_sql.STREAM_REVIEW_BURSTS),
        (
            daily.run_first_qualification,
            "qualified",
            expected_sql.STREAM_FIRST_QUALIFICATION,
        ),
    ],
    ids=["alerts", "bursts", "qualification"],
)
def test_feed_streams_resume_after_failure(
    spark, awkward, awkward_dir, land_reviews, out, stopping, job, table, statement
):
    reviews = awkward["review_feed"]
    for file_index in range(2):
        land_reviews(reviews[file_index::3])
    with stopping(table, batch_id=1):
        job(spark, land_reviews.path, str(out), pace=ONE_FILE_PER_TRIGGER)
    assert_matches_sql(
        job(spark, land_reviews(reviews[2::3]), str(out)), statement, awkward_dir
    )


def test_daily_totals_do_not_double_count_replayed_batch(
    spark, awkward, awkward_dir, land_reviews, out
):
    reviews = awkward["review_feed"]
    listings_path = get_table_path(awkward_dir, "apps")
    daily.run_category_daily_polarity(
        spark, land_reviews(reviews[::2]), listings_path, str(out)
    )
    delete_last_commit(out)
    daily_df = daily.run_category_daily_polarity(
        spark, land_reviews(reviews[1::2]), listings_path, str(out)
    )
    assert_matches_sql(
        daily_df, expected_sql.STREAM_CATEGORY_DAILY_POLARITY, awkward_dir
    )


def test_archive_stores_each_review_exactly_once(
    spark, awkward, awkward_dir, land_reviews, out
):
    reviews = awkward["review_feed"]
    feed.run_review_archive(spark, land_reviews(reviews[::2]), str(out))
    delete_last_commit(out)
    summary_df = feed.run_review_archive(spark, land_reviews(reviews[1::2]), str(out))
    assert_matches_sql(summary_df, expected_sql.STREAM_REVIEW_ARCHIVE, awkward_dir)
    distinct_reviews = (
        read_table(spark, awkward_dir, "review_feed").distinct().collect()
    )
    assert_rows(feed.read_archive(spark, str(out)).drop("posted_day"), distinct_reviews)
    partition_dirs = {path.name for path in out.glob("archive/posted_day=*")}
    assert partition_dirs == {
        f"posted_day={row.posted_day}" for row in summary_df.collect()
    }


def test_update_reception_resumes_after_failure(
    spark, awkward, awkward_dir, land_updates, land_reviews, out, stopping
):
    updates = awkward["app_updates"]
    reviews = awkward["review_feed"]
    job = update_reception.run_update_reception
    with stopping("reception"):
        job(spark, land_updates(updates[::2]), land_reviews(reviews[::2]), str(out))
    result_df = job(
        spark, land_updates(updates[1::2]), land_reviews(reviews[1::2]), str(out)
    )
    assert_matches_sql(result_df, expected_sql.STREAM_REVIEWS_AFTER_UPDATE, awkward_dir)


def test_updates_and_reviews_join_regardless_of_arrival_order(
    spark, land_updates, land_reviews, out
):
    job = update_reception.run_update_reception
    next_morning = NOON + timedelta(hours=20)
    land_reviews([make_feed_review(1, "B", next_morning)])
    assert job(
        spark, land_updates([update(1, "A", NOON)]), land_reviews.path, str(out)
    ).isEmpty()
    land_reviews(
        [
            make_feed_review(2, "A", next_morning),
            make_feed_review(3, "A", NOON + timedelta(hours=24)),
        ]
    )
    result_df = job(
        spark, land_updates([update(2, "B", NOON)]), land_reviews.path, str(out)
    )
    assert_rows(result_df.select("app", "valid_reviews"), [("A", 1), ("B", 1)])


def test_app_is_added_once_listed_and_removed_below_polarity_threshold(
    spark, land_lines, out
):
    def process_batch(records):
        input_dir = land_lines(list(map(csv_line, records)))
        return exports.run_stream_app_sentiment(spark, input_dir, str(out))

    assert_rows(process_batch([review("A", "0.3")] * 50), [])
    assert_rows(
        process_batch([listing("A")] * 2), [("A", "TOOLS", 50, Decimal("0.30"))]
    )
    assert_rows(process_batch([review("A", "0.29")]), [])


def test_later_positive_review_retracts_alerts_for_its_windows(
    spark, land_reviews, out
):
    negative_reviews = [make_feed_review(n, "A", NOON, "-0.3") for n in range(10)]
    assert (
        alerts.run_negative_alerts(
            spark, land_reviews(negative_reviews), str(out)
        ).count()
        == 6
    )
    positive_reviews = [make_feed_review(10, "A", NOON + timedelta(hours=1), "1")]
    remaining_alerts_df = alerts.run_negative_alerts(
        spark, land_reviews(positive_reviews), str(out)
    )
    assert_rows(
        remaining_alerts_df, [("A", NOON - timedelta(hours=5), 10, Decimal("-0.30"))]
    )


def test_late_review_merges_adjacent_bursts(spark, land_reviews, out):
    reviews = [
        make_feed_review(n, "A", NOON + n * alerts.BURST_GAP) for n in range(200)
    ]
    separate_bursts_df = alerts.run_review_bursts(
        spark, land_reviews(reviews[:120] + reviews[121:]), str(out)
    )
    assert_rows(separate_bursts_df.select("valid_reviews"), [(120,), (79,)])
    merged_bursts_df = alerts.run_review_bursts(
        spark, land_reviews([reviews[120]]), str(out)
    )
    assert_rows(
        merged_bursts_df, [("A", NOON, reviews[-1]["posted_at"], 200, Decimal("0.50"))]
    )


def test_late_reviews_update_or_retract_first_qualification_date(
    spark, land_reviews, out
):
    previous_day = NOON - timedelta(days=1)
    initial_reviews = [
        make_feed_review(n, "AB"[n % 2], previous_day if n < 98 else NOON, "0.3")
        for n in range(100)
    ]
    initial_df = daily.run_first_qualification(
        spark, land_reviews(initial_reviews), str(out)
    )
    assert_rows(
        initial_df.select("app", "first_day"), [("A", NOON.date()), ("B", NOON.date())]
    )
    late_reviews = [
        make_feed_review(100, "A", previous_day, "0.3"),
        make_feed_review(101, "B", previous_day, "0.2"),
    ]
    updated_df = daily.run_first_qualification(
        spark, land_reviews(late_reviews), str(out)
    )
    assert_rows(updated_df, [("A", previous_day.date(), 50, Decimal("0.30"), True)])


def test_processing_time_trigger_picks_up_new_files(spark, land_lines, out):
    report_table = exports.get_pricing_report_table(spark, str(out))
    trigger = TriggerConfig(every="200 milliseconds")
    job = exports.run_stream_category_pricing
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job, spark, land_lines.path, str(out), pace=trigger)
        try:
            for batch_id in range(2):
                land_lines([csv_line(listing("A"))])
                deadline = time.monotonic() + 120
                while report_table.last_batch() < batch_id:
                    assert not future.done() and time.monotonic() < deadline
                    time.sleep(0.1)
                assert_rows(
                    report_table.read(), [("TOOLS", batch_id + 1, 0, Decimal("0.00"))]
                )
            spark.streams.active[0].processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
    assert future.result().count() == 1
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None

"""Test the date-partitioned tables: flight returns and the review archive."""

from __future__ import annotations

import math
from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest

from storelens import filesystem
from storelens.jobs.flight_reports import run_airline_late_share, run_airport_delay
from storelens.streaming.feed import read_archive, run_review_archive
from storelens.streaming.flight_returns import (
    get_flight_return_tables,
    run_flight_returns_load,
)
from storelens.streaming.purge import run_review_archive_purge
from storelens.streaming.runner import TriggerConfig
from tests.building import make_feed_review, update, utc, write_parquet_rows
from tests.comparing import assert_rows

MONDAY = utc("2025-03-03 23:59")
TUESDAY = utc("2025-03-04")


@pytest.fixture
def stopping_at_move(monkeypatch):
    """Return a context manager that fails the second filesystem rename and expects that error."""
    original_rename = filesystem.rename

    @contextmanager
    def inject_failure():
        completed_renames = []

        def rename_or_fail(spark, source, target):
            if completed_renames:
                raise InterruptedError("stopped by the test")
            completed_renames.append(original_rename(spark, source, target))

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(filesystem, "rename", rename_or_fail)
            yield

    return inject_failure


def filed(**overrides):
    defaults = {
        "airport": "OSLO",
        "airline": "X",
        "year": 2021,
        "month": 3,
        "direction": "A",
    }
    return defaults | {"n_flights": 2, "avg_delay": -1.0, "n_late": 1} | overrides


def test_flight_returns_load_exactly_once_across_failures_and_late_files(
    spark, tmp_path, out, stopping_at_move
):
    valid = [filed(), filed(), filed(month=4), filed(month=5, n_flights=0, n_late=0)]
    invalid = [
        filed(month=13, airport=None),
        filed(year=None),
        filed(airline=None, direction="a"),
    ]
    invalid += [filed(direction=None), filed(n_late=3), filed(n_flights=-2, n_late=-2)]
    invalid += [filed(avg_delay=delay) for delay in (None, math.nan, -math.inf)]
    input_dir = tmp_path / "filed"
    write_parquet_rows(input_dir / "1.parquet", "flights", valid + invalid)
    with stopping_at_move():
        run_flight_returns_load(spark, str(input_dir), str(out))
    write_parquet_rows(input_dir / "2.parquet", "flights", [filed()])
    assert_rows(
        run_flight_returns_load(spark, str(input_dir), str(out)),
        [
            ("2021-03", "accepted", 3, 6),
            ("2021-04", "accepted", 1, 2),
            ("2021-05", "accepted", 1, 0),
            ("unknown", "bad_period", 2, 4),
            ("2021-03", "missing_name", 1, 2),
            ("2021-03", "bad_direction", 1, 2),
            ("2021-03", "bad_count", 2, 2),
            ("2021-03", "bad_delay", 3, 6),
        ],
    )
    accepted = get_flight_return_tables(spark, str(out))[0]
    assert_rows(
        accepted.read().select(*filed()), [row.values() for row in [*valid, filed()]]
    )
    assert len(list(out.glob("flights.parquet/year=2021/month=*"))) == 3
    delays = run_airport_delay(spark, accepted.path, str(tmp_path / "delay"))
    assert_rows(delays, [("OSLO", -1.0, None)])
    assert (
        run_airline_late_share(spark, accepted.path, str(tmp_path / "late")).count()
        == 1
    )


def test_purge_recovers_from_failure_and_archiving_resumes(
    spark, tmp_path, out, stopping_at_move
):
    feed_dir = tmp_path / "feed"
    first_batch = [
        make_feed_review(1, "Back", MONDAY),
        make_feed_review(2, "Gone", MONDAY),
        make_feed_review(3, "Tied", None),
    ]
    second_batch = [
        make_feed_review(4, "Quiet", MONDAY),
        make_feed_review(5, " Gone", TUESDAY),
        make_feed_review(6, "Gone", TUESDAY),
    ]
    write_parquet_rows(feed_dir / "1.parquet", "review_feed", first_batch)
    write_parquet_rows(
        feed_dir / "2.parquet", "review_feed", first_batch + second_batch
    )
    run_review_archive(spark, str(feed_dir), str(out), pace=TriggerConfig(max_files=1))
    retained_rows = (
        read_archive(spark, str(out)).filter("review_id IN (1, 4)").collect()
    )
    updates = [update(1, "Gone", TUESDAY, True), update(2, "Gone", MONDAY)]
    updates += [update(3, "Back", MONDAY, True), update(4, "Back", TUESDAY)]
    updates += [update(5, "Tied", MONDAY), update(6, "Tied", MONDAY, True)]
    updates_path = write_parquet_rows(
        tmp_path / "updates.parquet", "app_updates", updates
    )

    summary_df = run_review_archive_purge(spark, str(out), updates_path)
    assert_rows(
        summary_df,
        [("2025-03-03", 2, 1, 1), ("2025-03-04", 0, 2, 1), ("unknown", 0, 1, 1)],
    )
    with stopping_at_move():
        run_review_archive_purge(spark, str(out), updates_path)
    assert_rows(
        run_review_archive_purge(spark, str(out), updates_path),
        [("2025-03-03", 2, 0, 0)],
    )
    assert_rows(read_archive(spark, str(out)), retained_rows)
    (only_file,) = out.glob("archive/**/*.parquet")
    assert pq.read_metadata(only_file).num_rows == 2

    write_parquet_rows(
        feed_dir / "3.parquet",
        "review_feed",
        [*second_batch, make_feed_review(7, "Back", TUESDAY)],
    )
    run_review_archive(spark, str(feed_dir), str(out))
    assert_rows(read_archive(spark, str(out)).select("review_id"), [(1,), (4,), (7,)])


def test_purge_raises_when_archive_is_missing(spark, tmp_path, out):
    updates_path = write_parquet_rows(tmp_path / "updates.parquet", "app_updates", [])
    with pytest.raises(FileNotFoundError):
        run_review_archive_purge(spark, str(out), updates_path)

"""Test that batch and streaming jobs either read all input, regardless of layout, or fail."""

from __future__ import annotations

import os
import time

import pytest

from storelens.jobs.flight_reports import run_airport_delay
from storelens.sources.lines import read_lines
from storelens.sources.tables import read_flights, read_review_feed, read_table
from storelens.streaming import exports, feed, update_reception
from tests.building import (
    csv_line,
    create_df,
    listing,
    make_feed_review,
    update,
    utc,
    write_lines,
    write_parquet_rows,
)
from tests.comparing import assert_rows

NOON = utc("2025-03-01 12:00")
FLIGHTS = [
    ("OSLO", "AIR", 2020, 1, "A", 1, 10.0, 0),
    ("OSLO", "AIR", 2021, 2, "A", 3, 2.0, 1),
]
LISTING_LINE = csv_line(listing("A"))


@pytest.fixture(scope="module")
def layouts(spark, tmp_path_factory):
    """Write the same flight records in several file layouts and return the root directory."""
    root = tmp_path_factory.mktemp("layouts") / "a b+c"
    flights_df = create_df(spark, "flights", FLIGHTS)
    flights_df.write.partitionBy("year", "month").parquet(str(root / "flights.parquet"))
    for i, row in enumerate(FLIGHTS):
        write_parquet_rows(root / f"flat/part-{i}.parquet", "flights", [row])
        write_parquet_rows(root / f"unnamed/00000{i}_0", "flights", [row])
        write_parquet_rows(root / f"nested/{'late/' * i}part.parquet", "flights", [row])
        write_lines(root / f"text/{'day=1/' * i}part", [",".join(map(str, row))])
    return root


def backdate_file(path):
    year_ago = time.time() - 365 * 86_400
    os.utime(path, (year_ago, year_ago))


@pytest.mark.parametrize(
    "path",
    [
        "flat",
        "flat/part-*",
        "flights.parquet",
        "flights.parquet/y*",
        "unnamed",
        "nested",
        "text",
    ],
)
def test_all_layouts_yield_same_rows_and_report(spark, layouts, out, path):
    assert_rows(read_flights(spark, f"{layouts}/{path}"), FLIGHTS)
    assert_rows(
        run_airport_delay(spark, f"{layouts}/{path}", str(out)), [("OSLO", 4.0, None)]
    )


def test_reads_partitioned_table_from_data_dir_and_with_unpartitioned_input(
    spark, layouts
):
    assert_rows(read_table(spark, str(layouts), "flights"), FLIGHTS)
    assert_rows(
        read_flights(spark, [f"{layouts}/flat", f"{layouts}/flights.parquet"]),
        FLIGHTS * 2,
    )


def test_rejects_input_that_cannot_be_fully_read(spark, tmp_path):
    write_lines(tmp_path / "mixed/a.csv", [LISTING_LINE])
    write_parquet_rows(
        tmp_path / "mixed/deep/b.parquet", "store_lines", [("b", 1, LISTING_LINE)]
    )
    with pytest.raises(ValueError, match="either CSV or Parquet"):
        read_lines(spark, str(tmp_path / "mixed"))
    with pytest.raises(ValueError, match="no Parquet files"):
        read_review_feed(spark, str(tmp_path / "mixed/a.csv"))

    misnamed_path = write_parquet_rows(
        tmp_path / "misnamed.csv", "store_lines", [("b", 1, LISTING_LINE)]
    )
    with pytest.raises(Exception, match="misnamed.csv is a Parquet file"):
        read_lines(spark, misnamed_path).count()

    create_df(spark, "flights", FLIGHTS).write.partitionBy("year").parquet(
        str(tmp_path / "table")
    )
    write_parquet_rows(tmp_path / "table/stray.parquet", "flights", FLIGHTS)
    with pytest.raises(ValueError, match="partitioned table and other files"):
        read_flights(spark, str(tmp_path / "table"))


def test_stream_processes_backdated_nested_and_archived_files_once(
    spark, tmp_path, out
):
    def run_and_count_free_apps():
        report_df = exports.run_stream_category_pricing(
            spark, str(landing_dir), str(out)
        )
        return sum(row.free_apps for row in report_df.collect())

    (landing_dir := tmp_path / "landing").mkdir()
    assert run_and_count_free_apps() == 0
    write_lines(landing_dir / "new.csv", [LISTING_LINE])
    assert run_and_count_free_apps() == 1
    backdate_file(write_lines(landing_dir / "late/old.csv", [LISTING_LINE] * 5))
    backdate_file(
        write_parquet_rows(
            landing_dir / "old.parquet",
            "store_lines",
            [("x", 1, LISTING_LINE), ("x", 2, LISTING_LINE)],
        )
    )
    assert run_and_count_free_apps() == run_and_count_free_apps() == 8


def test_stream_processes_backdated_review_and_update_files_once(spark, tmp_path, out):
    def write_input_files(record_id):
        yield write_parquet_rows(
            updates_dir / f"{record_id}.parquet",
            "app_updates",
            [update(record_id, "A", NOON)],
        )
        yield write_parquet_rows(
            reviews_dir / f"{record_id}.parquet",
            "review_feed",
            [make_feed_review(record_id, "A", NOON)],
        )

    def run_stream():
        reception_df = update_reception.run_update_reception(
            spark, str(updates_dir), str(reviews_dir), str(out)
        )
        return sorted(reception_df.select("update_id", "valid_reviews").collect())

    updates_dir = tmp_path / "updates"
    reviews_dir = tmp_path / "reviews"
    list(write_input_files(1))
    assert run_stream() == [(1, 1)]
    for path in write_input_files(2):
        backdate_file(path)
    assert run_stream() == run_stream() == [(1, 2), (2, 2)]


def test_stream_rejects_column_stored_only_in_partition_path(spark, tmp_path, out):
    reviews_df = create_df(spark, "review_feed", [make_feed_review(1, "A", NOON)])
    reviews_df.write.partitionBy("app").parquet(str(tmp_path / "feed"))
    with pytest.raises(Exception, match="leaves a column to the name of its folder"):
        feed.run_review_archive(spark, str(tmp_path / "feed"), str(out))

"""Test diffing a new crawl against the loaded baseline and publishing it."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from storelens import cli
from storelens.jobs.crawls import (
    get_latest_published_crawl,
    release_crawl,
    run_crawl_change_set,
)
from storelens.sources.schemas import LISTING_HEADER
from storelens.sources.tables import read_table, read_tables
from tests.building import csv_line, listing, review, write_lines, write_parquet_rows
from tests.comparing import assert_rows


@pytest.fixture
def crawl(tmp_path):
    """Return a factory that writes a ten-listing raw crawl and returns crawl and baseline paths."""
    apps_path = write_parquet_rows(
        tmp_path / "apps.parquet", "apps", [listing("A")] * 30
    )
    reviews_path = write_parquet_rows(
        tmp_path / "reviews.parquet", "app_reviews", [review("A", "0.5")]
    )

    def write_crawl(n_recategorized, n_reviews):
        records = [
            listing("A", "ART" if n < n_recategorized else " TOOLS") for n in range(10)
        ]
        lines = map(csv_line, records + [review("A", "1e-3")] * n_reviews)
        return (
            write_lines(
                tmp_path / f"{n_recategorized}-{n_reviews}.csv", [*lines, "cut"]
            ),
            apps_path,
            reviews_path,
        )

    return write_crawl


def count_published_rows(spark, output_dir):
    crawl_dir = get_latest_published_crawl(spark, str(output_dir))
    return [
        table.count() for table in read_tables(spark, crawl_dir, "apps", "app_reviews")
    ]


def test_crawl_is_published_only_within_drift_threshold(spark, crawl, out):
    audit, published = release_crawl(spark, *crawl(1, 2), str(out))
    assert published and count_published_rows(spark, out) == [10, 2]
    assert_rows(
        audit.filter("field IN ('category', 'price')"),
        [
            ("category", "TOOLS", 30, 9, 0.1, True),
            ("category", "ART", 0, 1, 0.1, True),
            ("price", "zero", 30, 10, 0.0, True),
        ],
    )
    assert cli.main(["crawl-release-gate", *crawl(2, 3), str(out)]) == 1
    audit, published = release_crawl(spark, *crawl(0, 0), str(out))
    assert_rows(
        audit.filter("field = 'sentiment'"),
        [("sentiment", "Positive", 1, 0, None, False)],
    )
    assert not published and count_published_rows(spark, out) == [10, 2]
    assert cli.main(["crawl-release-gate", *crawl(0, 4), str(out)]) == 0
    assert (
        count_published_rows(spark, out) == [10, 4]
        and len(list(out.glob("*/audit.parquet"))) == 4
    )


def test_release_interrupted_between_table_writes_publishes_nothing(
    spark, crawl, out, monkeypatch
):
    original_write = DataFrameWriter.parquet

    def fail_on_reviews_write(writer, path):
        if path.endswith("app_reviews.parquet"):
            raise InterruptedError
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", fail_on_reviews_write)
    with pytest.raises(InterruptedError):
        release_crawl(spark, *crawl(0, 1), str(out))
    assert (
        list(out.glob("*/apps.parquet"))
        and get_latest_published_crawl(spark, str(out)) is None
    )


def test_change_set_compares_distinct_trimmed_listings(spark, tmp_path, out):
    old = [listing("Same", size=None), listing("Gone"), listing("Moved"), listing(" ")]
    new = [listing("Same ", size="")] * 2 + [
        listing("New"),
        listing("Moved", "ART", price="$0"),
    ]
    old += [listing("Swapped", "A", size="1"), listing("Swapped", "B", size="2")]
    new += [listing("Swapped", "A", size="2"), listing("Swapped", "B", size="1")]
    lines = [*map(csv_line, new), LISTING_HEADER, "", csv_line(review("Reviewed", "1"))]
    exports_path = write_lines(tmp_path / "new.csv", lines)
    baseline_path = write_parquet_rows(tmp_path / "apps.parquet", "apps", old)
    assert sorted(
        run_crawl_change_set(spark, exports_path, baseline_path, str(out)).collect()
    ) == [
        ("Gone", "missing", 1, 0, []),
        ("Moved", "changed", 1, 1, ["category", "price"]),
        ("New", "added", 0, 1, []),
        ("Swapped", "changed", 2, 2, []),
    ]
    output_df = read_table(spark, str(out), "apps").select("app", "category")
    assert_rows(
        output_df,
        [("Moved", "ART"), ("New", "TOOLS"), ("Swapped", "A"), ("Swapped", "B")],
    )
    assert (out / "_SUCCESS").exists()

"""Test ingestion from CSV files on disk. The malformed lines are synthetic."""

from __future__ import annotations

import gzip
from collections import defaultdict

import pytest
from pyspark.errors import AnalysisException

from storelens.jobs import expected_sql, ingest
from storelens.sources.lines import read_lines
from storelens.sources.records import Dialect
from storelens.sources.schemas import LISTING_HEADER
from storelens.sources.tables import read_listings, read_reviews, get_table_path
from tests.building import csv_line, listing, write_lines
from tests.comparing import assert_matches_sql, assert_rows


@pytest.fixture(scope="module")
def exports(awkward, tmp_path_factory):
    """Rebuild the CSV exports from the edge-case dataset's raw lines and return their directory."""
    export_dir = tmp_path_factory.mktemp("exports")
    lines_by_file = defaultdict(list)
    for row in awkward["store_lines"]:
        lines_by_file[row["file_name"]].append(row["line"])
    for name, lines in lines_by_file.items():
        write_lines(export_dir / name, lines)
    return str(export_dir)


def test_listings_load_from_csv_files(spark, exports, awkward_dir, out):
    listings_df = ingest.run_ingest_apps(spark, exports, str(out))
    assert_matches_sql(listings_df, expected_sql.INGEST_APPS, awkward_dir)
    assert read_listings(spark, str(out)).count() == listings_df.count()


def test_reviews_load_from_csv_files(spark, exports, awkward_dir, out):
    reviews_df = ingest.run_ingest_reviews(spark, exports, str(out))
    assert_matches_sql(reviews_df, expected_sql.INGEST_REVIEWS, awkward_dir)


def test_mixed_ingest_counts_match_written_rows(spark, exports, awkward_dir, out):
    counts_df = ingest.run_ingest_mixed(spark, exports, str(out))
    assert_matches_sql(counts_df, expected_sql.INGEST_MIXED, awkward_dir)
    for record_type, table_name in ingest.TABLE_NAMES.items():
        written_counts_df = (
            spark.read.parquet(get_table_path(str(out), table_name))
            .groupBy("file_name")
            .count()
        )
        assert_rows(
            written_counts_df,
            counts_df.select("file_name", f"{record_type}_lines").collect(),
        )


def test_line_numbers_are_continuous_across_input_splits(
    spark, exports, awkward_dir, out, settings
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "9001",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    rejected_df = ingest.run_quarantine(spark, exports, str(out))
    assert_matches_sql(rejected_df, expected_sql.QUARANTINE_BAD_LINES, awkward_dir)


def test_strict_validation_fails_only_on_rejected_lines(spark, tmp_path, out):
    valid_lines = [
        LISTING_HEADER,
        "",
        csv_line(listing("Fine")),
        "Fine,nan,nan,nan,nan",
    ]
    clean_path = write_lines(tmp_path / "clean.csv", valid_lines)
    assert ingest.run_quarantine(
        spark, clean_path, str(out / "clean"), strict=True
    ).isEmpty()
    dirty_path = write_lines(tmp_path / "dirty.csv", [*valid_lines, "Fine,ok"])
    with pytest.raises(ingest.RejectedLinesError):
        ingest.run_quarantine(spark, dirty_path, str(out / "dirty"), strict=True)
    quarantine_df = spark.read.parquet(str(out / "dirty"))
    assert_rows(quarantine_df, [("dirty.csv", 5, "field_count", "Fine,ok")])


def test_ingest_fails_on_malformed_line_when_configured(spark, tmp_path, out):
    path = write_lines(tmp_path / "cut.csv", [csv_line(listing("Fine")), "Cut,short"])
    with pytest.raises(Exception, match="malformed line in cut.csv: Cut,short"):
        ingest.run_ingest_apps(
            spark, path, str(out), dialect=Dialect(fail_on_malformed=True)
        )


def test_reads_gzip_files_and_crlf_line_endings(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(b"one\n"))
    (tmp_path / "b.csv").write_bytes("two\r\nthree".encode("utf-8-sig"))
    expected = [("a.csv.gz", "one"), ("b.csv", "two"), ("b.csv", "three")]
    assert_rows(read_lines(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("read", [read_listings, read_reviews])
def test_archived_lines_yield_same_rows_as_csv_files(spark, exports, awkward_dir, read):
    archived_df = read(spark, get_table_path(awkward_dir, "store_lines"))
    assert_rows(archived_df, read(spark, exports).collect())


def test_rejects_table_with_wrong_schema(spark, awkward_dir):
    with pytest.raises(AnalysisException, match="translated_review"):
        read_reviews(spark, get_table_path(awkward_dir, "apps"))


def test_rejects_mixed_csv_and_parquet_inputs(spark, exports, awkward_dir):
    with pytest.raises(ValueError, match="either CSV or Parquet"):
        read_lines(spark, [exports, get_table_path(awkward_dir, "store_lines")])

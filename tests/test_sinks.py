"""Tests for output directories, text reports, stored tables and the shared workspace."""

from __future__ import annotations

import itertools
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from storelens import workspace
from storelens.sinks.output import validate_output_path, write_table
from storelens.sinks.reports import ReportFormat, read_report, write_report
from storelens.sinks.stored_tables import AppendTable, UpsertTable
from tests.building import create_df, read_report_lines, write_lines
from tests.comparing import assert_rows

SCHEMA = "key string, value bigint"
REPORT_FORMAT = ReportFormat(("key",), ("value",))


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_df(spark, SCHEMA, pairs)


@pytest.fixture
def failing(spark):
    """Return a DataFrame that raises an error partway through a write."""
    value = F.when(F.col("id") < 3, F.col("id")).otherwise(F.raise_error("stopped"))
    return spark.range(4).select(F.lit("a").alias("key"), value.alias("value"))


def test_reversible_report_round_trips_keys_with_special_characters(spark, rows, out):
    characters = '",n\t\n\r\ufeff'
    keys = [
        "".join(key)
        for n in range(5)
        for key in itertools.product(characters, repeat=n)
    ]
    write_report(
        rows(*[(key, 1) for key in keys]), str(out), REPORT_FORMAT.reversible()
    )
    assert_rows(read_report(spark, str(out)), [(key, "1") for key in keys])


def test_read_report_rejects_incomplete_output(spark, out):
    write_lines(out / "part-0", ["a\t1"])
    with pytest.raises(FileNotFoundError):
        read_report(spark, str(out))


def test_overwrite_backs_up_existing_output(rows, out):
    write_lines(out / "part-old", ["old"])
    write_report(rows(("a", 1)), str(out), REPORT_FORMAT, replace=True)
    (backup_dir,) = out.parent.glob("_*")
    assert read_report_lines(out) == ["a\t1"] and read_report_lines(backup_dir) == [
        "old"
    ]


def test_failed_overwrite_preserves_existing_output(failing, out):
    write_lines(out / "part-old", ["old"])
    with pytest.raises(Exception, match="stopped"):
        write_table(failing.coalesce(1), str(out), replace=True)
    assert read_report_lines(out) == ["old"] and list(out.parent.iterdir()) == [out]


def test_overwrite_rejects_path_containing_working_directory(spark):
    with pytest.raises(ValueError, match="holds the working directory"):
        validate_output_path(spark, "..", replace=True)


def test_append_is_idempotent_per_batch(spark, rows, out):
    table = AppendTable(spark, str(out), SCHEMA)
    assert table.read().isEmpty()
    for batch_id in (0, 0, 1):
        table.append(batch_id, rows(("a", batch_id)))
    assert_rows(table.read(), [("a", 0), ("a", 1)])
    assert_rows(table.read(after=0), [("a", 1)])


def get_scanned_folders(df):
    return {file.split("/")[-2].rpartition("-")[0] for file in df.inputFiles()}


def test_tiered_compaction_merges_small_batches_and_preserves_incremental_reads(
    spark, rows, out
):
    AppendTable(spark, str(out), SCHEMA).append(0, rows(("a", 0), ("a", 0)))
    (previous_run_dir,) = out.iterdir()
    table = AppendTable(spark, str(out), SCHEMA, compact_every=2)
    for batch_id in (1, 2, 2, 5, 6, 7, 8):
        table.append(batch_id, rows(("a", batch_id)))
    assert get_scanned_folders(table.read()) == {
        "merged-2-0000000000-0000000005",
        "merged-1-0000000006-0000000007",
        "batch-0000000008",
    }
    for after in (-1, 1, 6, 8):
        expected = [("a", value) for value in (0, 0, 1, 2, 5, 6, 7, 8) if value > after]
        assert_rows(AppendTable(spark, str(out), SCHEMA).read(after), expected)
    assert previous_run_dir.exists() and not list(out.glob("batch-000000000[125]-*"))


def test_compaction_skips_large_batches(spark, rows, out):
    table = AppendTable(spark, str(out), SCHEMA, compact_every=2, large_bytes=1)
    for batch_id in range(3):
        table.append(batch_id, rows(("a", batch_id)))
    assert not list(out.glob("merged-*"))


def test_interrupted_compaction_is_ignored_and_retried(spark, rows, out):
    table = AppendTable(spark, str(out), SCHEMA)
    for batch_id in range(3):
        table.append(batch_id, rows(("a", batch_id)))
    partial_df = rows(("a", 0)).withColumn("_batch", F.lit(0).cast("bigint"))
    no_marker_writer = partial_df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    no_marker_writer.parquet(str(out / "merged-1-0000000000-0000000001-0"))
    expected = [("a", 0), ("a", 1), ("a", 2)]
    assert_rows(table.read(), expected)
    AppendTable(spark, str(out), SCHEMA, compact_every=2).append(2, rows(("a", 2)))
    assert len(get_scanned_folders(table.read())) == 2
    assert_rows(table.read(), expected)


def test_append_rejects_stale_batch_id(spark, rows, out):
    table = AppendTable(spark, str(out), SCHEMA)
    table.append(3, rows(("a", 1)))
    with pytest.raises(ValueError, match="past batch 0"):
        table.append(0, rows(("b", 2)))


def test_batches_commit_when_session_disables_success_markers(
    spark, rows, out, settings
):
    settings({"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"})
    table = AppendTable(spark, str(out), SCHEMA)
    table.append(0, rows(("a", 1)))
    assert_rows(table.read(), [("a", 1)])


def test_upsert_replaces_all_rows_for_matching_keys_and_deletes_removed_keys(
    spark, rows, out
):
    table = UpsertTable(spark, str(out), SCHEMA, ["key"])
    table.replace(0, rows(("a", 1), ("a", 2), ("b", 3), ("c", 4), ("c", 4)))
    table.replace(1, rows(("a", 5), ("d", 6)), removed=rows(("a", 0), ("b", 0)))
    table.replace(1, rows(("a", 7)))
    assert_rows(table.read(), [("a", 5), ("c", 4), ("c", 4), ("d", 6)])
    assert_rows(table.read(among=rows(("a", 0), ("b", 0)).select("key")), [("a", 5)])


def test_failed_batch_is_not_visible_to_readers(spark, rows, failing, out):
    table = UpsertTable(spark, str(out), SCHEMA, ["key"])
    table.replace(0, rows(("a", 1)))
    with pytest.raises(Exception, match="stopped"):
        table.replace(1, failing)
    assert_rows(table.read(), [("a", 1)])
    table.replace(1, rows(("a", 2)))
    assert_rows(table.read(), [("a", 2)])


def test_compaction_preserves_rows_and_deletes_only_files_from_current_run(
    spark, rows, out
):
    UpsertTable(spark, str(out), SCHEMA, ["key"]).replace(0, rows(("a", 1), ("b", 1)))
    (previous_run_dir,) = out.iterdir()
    table = UpsertTable(spark, str(out), SCHEMA, ["key"], compact_every=2)
    for batch_id in range(1, 7):
        table.accumulate(batch_id, rows(("a", 1)), F.sum("value").alias("value"))
    assert_rows(table.read(), [("a", 7), ("b", 1)])
    assert previous_run_dir.exists() and not list(out.glob("*-000000000[12]-*"))


def test_materialize_writes_to_configured_shared_folder(spark):
    materialized_df = workspace.materialize(spark.range(3, numPartitions=1))
    (file,) = (Path(urlparse(uri).path) for uri in materialized_df.inputFiles())
    assert file.exists() and file.is_relative_to(
        urlparse(workspace.get_shared_folder(spark)).path
    )
    workspace.release(materialized_df)
    assert not file.exists()


def test_shared_folder_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_SETTING):
        workspace.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))

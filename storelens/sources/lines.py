"""Read raw exports as lines of text.

An input is a CSV file, a directory or glob pattern of CSV files, or a list of such paths. Exports
archived as a Parquet table of ``file_name``, ``line_no`` and ``line`` are also supported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.sources.files import Paths, is_text_input, read_input, source_file_name
from storelens.workspace import materialize


def select_lines(input_df: DataFrame) -> DataFrame:
    """Select ``file_name`` and ``line`` from a scan of text files or archived lines."""
    if is_text_input(input_df):
        return input_df.select(
            source_file_name().alias("file_name"), F.col("value").alias("line")
        )
    return input_df.select("file_name", "line")


def read_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read all input lines, including duplicates, as ``file_name`` and ``line``."""
    return select_lines(read_input(spark, paths))


def read_lines_with_position(spark: SparkSession, paths: Paths) -> DataFrame:
    """Like :func:`read_lines`, plus the position columns required by :func:`add_line_numbers`."""
    input_df = read_input(spark, paths)
    if not is_text_input(input_df):
        return input_df.select("file_name", "line_no", "line")
    return input_df.select(
        source_file_name().alias("file_name"),
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_position"),
    )


def add_line_numbers(lines_df: DataFrame, condition: Column) -> DataFrame:
    """Filter a :func:`read_lines_with_position` result by ``condition`` and add a 1-based ``line_no``.

    Tasks read large files in blocks. A single scan selects the matching lines and counts the rest
    per block. A line number is the position within the block plus the line count of all preceding
    blocks, so no file is sorted and only the matching lines are shuffled.
    """
    if "line_no" in lines_df.columns:
        return lines_df.filter(condition)
    block_keys = ["_file", "_block"]
    matched_row = F.when(
        condition,
        F.struct(*lines_df.drop(*block_keys, "_position").columns, "_position"),
    )
    counts_df = materialize(
        lines_df.groupBy(*block_keys, matched_row.alias("kept")).agg(
            F.count("*").alias("lines"), F.min("_position").alias("start")
        )
    )
    file_window = Window.partitionBy("_file").orderBy("_block")
    lines_before = F.sum("lines").over(file_window) - F.col("lines")
    offsets_df = (
        counts_df.groupBy(*block_keys)
        .agg(F.sum("lines").alias("lines"), F.min("start").alias("start"))
        .select(*block_keys, (lines_before - F.col("start") + 1).alias("offset"))
    )
    return (
        counts_df.filter(F.col("kept").isNotNull())
        .join(offsets_df, block_keys)
        .select("kept.*", (F.col("kept._position") + F.col("offset")).alias("line_no"))
        .drop("_position")
    )

"""File readers that either read an input in full or fail the job.

An input is a file, a directory, a glob pattern or a list of these. Directories are read
recursively. The files must be either all Parquet or all text.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens import filesystem

Paths = str | Sequence[str]

PARQUET_SUFFIX = ".parquet"

_TEXT_SUFFIXES = (".csv", ".txt", ".gz", ".bz2")
# A Parquet file starts with its magic bytes, followed by the start of a page header or the footer.
_PARQUET_MAGIC_PREFIX = b"PAR1\x15"
_PARTITION_PATH_PATTERN = re.compile(r"(/[^/=]+=[^/]*)+/[^/]*$")


def to_path_list(paths: Paths) -> list[str]:
    """Normalize one or more paths to a list."""
    return [paths] if isinstance(paths, str) else list(paths)


def source_file_name() -> Column:
    """Return the decoded name of each row's source file. Spark reports it percent-encoded."""
    return F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )


def refusing(scan_df: DataFrame, condition: Column, reason: str) -> DataFrame:
    """Add a check that fails a file scan, reporting the file path, if a row matches ``condition``."""
    message = F.concat(F.col("_metadata.file_path"), F.lit(f" {reason}"))
    return scan_df.filter(F.when(condition, F.raise_error(message)).otherwise(True))


def require_text_files(scan_df: DataFrame) -> DataFrame:
    """Make a text scan fail on Parquet files, which would otherwise be read as malformed lines."""
    is_parquet = F.col("value").startswith(_PARQUET_MAGIC_PREFIX.decode())
    return refusing(scan_df, is_parquet, "is a Parquet file among text files")


def _are_parquet_files(spark: SparkSession, files: list[str]) -> bool:
    """Detect Parquet from all file suffixes and the magic bytes of one file with no known suffix."""
    known_suffixes = (PARQUET_SUFFIX, *_TEXT_SUFFIXES)
    format_samples = {
        file.endswith(PARQUET_SUFFIX): file
        for file in files
        if file.endswith(known_suffixes)
    }
    if unknown_file := next(
        (file for file in files if not file.endswith(known_suffixes)), None
    ):
        prefix = filesystem.read_first_bytes(
            spark, unknown_file, len(_PARQUET_MAGIC_PREFIX)
        )
        format_samples[prefix == _PARQUET_MAGIC_PREFIX] = unknown_file
    if len(format_samples) > 1:
        raise ValueError(
            f"expected either CSV or Parquet files, got {sorted(format_samples.values())}"
        )
    return True in format_samples


def _read_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet path, including the partition columns from its ``name=value`` directories."""
    matches = map(
        _PARTITION_PATH_PATTERN.search, filesystem.list_data_files(spark, [path])
    )
    root, *other_roots = {
        match and match.string[: match.start()] for match in matches
    } or {None}
    if other_roots:
        raise ValueError(
            f"{path} holds a partitioned table and other files; name each table"
        )
    options = {"basePath": root} if root else {"recursiveFileLookup": "true"}
    return spark.read.options(**options).parquet(path)


def read_input(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read Parquet files as a table, or text files as lines in a single ``value`` column.

    Files are listed eagerly, so every action on the result reads the same set of files.
    """
    paths = to_path_list(paths)
    files = filesystem.list_data_files(spark, paths)
    reader = spark.read.option("recursiveFileLookup", "true")
    if not _are_parquet_files(spark, files):
        return require_text_files(reader.text(paths))
    if not any(map(_PARTITION_PATH_PATTERN.search, files)):
        return reader.parquet(*paths)
    return reduce(
        DataFrame.unionByName, (_read_partitioned(spark, path) for path in paths)
    )


def is_text_input(input_df: DataFrame) -> bool:
    """Return whether a result of :func:`read_input` contains lines from text files."""
    return input_df.columns == ["value"]

"""Helpers for safely writing to an output directory that may already exist."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from storelens import filesystem
from storelens.sources.files import Paths, to_path_list
from storelens.workspace import get_shared_folder

log = logging.getLogger(__name__)


def validate_output_path(
    spark: SparkSession, output: str, *inputs: Paths, replace: bool = False
) -> None:
    """Fail fast if the output exists without ``replace`` set, or contains a protected path."""
    if not filesystem.exists(spark, output):
        return
    if not replace:
        raise FileExistsError(f"output folder {output} already exists")
    protected_paths = {
        ".": "working directory",
        get_shared_folder(spark): "shared folder",
    }
    protected_paths |= {
        path: f"input {path}" for paths in inputs for path in to_path_list(paths)
    }
    output_prefix = filesystem.to_absolute_uri(spark, output).rstrip("/") + "/"
    for path, description in protected_paths.items():
        if (filesystem.to_absolute_uri(spark, path) + "/").startswith(output_prefix):
            raise ValueError(
                f"refusing to replace {output}, which holds the {description}"
            )


def _backup_path(staging_path: str) -> str:
    """Return the backup path for the output that a staging directory replaces."""
    return ".replaced-".join(staging_path.rsplit(".staging-", 1))


def recover_interrupted_overwrite(spark: SparkSession, output: str) -> None:
    """Publish the staged output if a run was interrupted just after backing up the previous one."""
    if filesystem.exists(spark, output):
        return
    parent, _, name = filesystem.to_absolute_uri(spark, output).rpartition("/")
    for staging_path in filesystem.glob(
        spark, filesystem.join(parent, f"_{name}.staging-*")
    ):
        if filesystem.exists(spark, _backup_path(staging_path)):
            filesystem.rename(spark, staging_path, output)


@contextmanager
def publishing(
    spark: SparkSession, output: str, replace: bool = False
) -> Iterator[str]:
    """Yield a directory to write to, and publish its contents at ``output``.

    Overwrites are staged and swapped in only once complete, so a failed write leaves the existing
    output intact. The previous output is never deleted: it is moved to a sibling directory named
    ``_<name>.replaced-<id>``, which Spark readers ignore.
    """
    validate_output_path(spark, output, replace=replace)
    if not filesystem.exists(spark, output):
        yield output
        return
    parent, _, name = filesystem.to_absolute_uri(spark, output).rpartition("/")
    staging_dir = filesystem.ManagedDirectory(spark, parent, f"_{name}.staging")
    try:
        yield staging_dir.path
    except BaseException:
        staging_dir.remove()
        raise
    backup_path = _backup_path(staging_dir.path)
    filesystem.rename(spark, output, backup_path)
    filesystem.rename(spark, staging_dir.path, output)
    log.info("the earlier content of %s is kept in %s", output, backup_path)


def write_table(df: DataFrame, output: str, replace: bool = False) -> DataFrame:
    """Write a DataFrame as a Parquet table and read it back."""
    spark = df.sparkSession
    with publishing(spark, output, replace) as write_path:
        df.write.parquet(write_path)
    return spark.read.schema(df.schema).parquet(output)

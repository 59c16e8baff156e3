"""File and directory utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"

# Writer options that create the _SUCCESS marker even if the cluster config disables it.
MARK_SUCCESS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def _resolve(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and the fully qualified Path for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def join(folder: str, *names: str) -> str:
    """Append segments to a path or URI."""
    return "/".join([folder.rstrip("/"), *names])


def to_absolute_uri(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI without a trailing slash."""
    return _resolve(spark, path)[1].toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory has the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, join(folder, SUCCESS_MARKER))


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files in a directory."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, sorted by name."""
    fs, hadoop_path = _resolve(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Create the ``_SUCCESS`` marker in a directory populated by multiple writes."""
    fs, marker_path = _resolve(spark, join(folder, SUCCESS_MARKER))
    fs.create(marker_path).close()


def list_data_files(spark: SparkSession, paths: list[str]) -> list[str]:
    """Recursively list non-hidden files under the paths or globs. Raises if one matches nothing.

    Uses Spark's file listing, which runs on the executors when there are many directories.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    uris = reader.load(paths)._jdf.inputFiles()
    # Concatenate in the JVM, since fetching a Java array takes one Py4J call per element.
    joined_uris = getattr(spark._jvm, "org.apache.hadoop.util.StringUtils").join(
        " ", uris
    )
    return [unquote(uri) for uri in joined_uris.split()]


def read_first_bytes(spark: SparkSession, path: str, count: int) -> bytes:
    """Read up to ``count`` bytes from the start of a file."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readNBytes(count))


def make_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target must not already exist."""
    fs, source_path = _resolve(spark, source)
    target_path = _resolve(spark, target)[1]
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


def move_files(spark: SparkSession, targets: Mapping[str, str]) -> None:
    """Move each file to its target path, creating parent directories as needed."""
    for parent_dir in {target.rpartition("/")[0] for target in targets.values()}:
        make_directory(spark, parent_dir)
    for source, target in targets.items():
        rename(spark, source, target)


class ManagedDirectory:
    """A new, uniquely named directory. The library never deletes anything else."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.path = join(parent, f"{prefix}-{uuid.uuid4().hex}")
        self._system, self._location = _resolve(spark, self.path)

    def remove(self) -> None:
        """Delete the directory and its contents."""
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Create the directory and register it for deletion when the Spark application exits."""
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

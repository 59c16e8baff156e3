"""Read landing directories as streams and run streaming queries against an output directory.

Rows and their duplicates can arrive arbitrarily late, so no stream sets a watermark or drops late
data. State is therefore stored on disk in RocksDB and backed up to the checkpoint in the output
directory. Rerunning a job with the same output resumes it from that checkpoint.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from storelens import filesystem
from storelens.session import get_parallelism
from storelens.sources import schemas
from storelens.sources.files import PARQUET_SUFFIX, require_text_files, refusing
from storelens.sources.lines import select_lines

_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the number of state rows requires an extra read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_settings_lock = threading.Lock()

# By default, Spark skips subdirectories and files over a week older than the newest it has seen.
_FILE_SOURCE_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "3650000d"}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and micro-batch size limits for a file stream.

    Attributes:
        every: Processing-time interval, such as ``"1 minute"``, at which to poll for files until
            stopped. If unset, the job processes all available files and returns.
        max_files: Maximum number of files per micro-batch. Overrides ``max_bytes``.
        max_bytes: Maximum input size per micro-batch. The rest is deferred to the next batch.
    """

    every: str | None = None
    max_files: int | None = None
    max_bytes: int = 64 * 2**30


AVAILABLE_NOW = TriggerConfig()


def _build_stream_reader(spark: SparkSession, pace: TriggerConfig) -> DataStreamReader:
    reader = spark.readStream.options(**_FILE_SOURCE_OPTIONS)
    if pace.max_files:
        return reader.option("maxFilesPerTrigger", pace.max_files)
    return reader.option("maxBytesPerTrigger", pace.max_bytes)


def _to_stream_source_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, as file streams accept only directories and globs."""
    if not filesystem.is_file(spark, path):
        return path
    parent_dir, _, file_name = filesystem.to_absolute_uri(spark, path).rpartition("/")
    return f"{parent_dir}/{{{file_name}}}"


def stream_table(
    spark: SparkSession,
    landing: str,
    schema: str,
    pace: TriggerConfig,
    file_glob: str = "*",
) -> DataFrame:
    """Stream Parquet files matching ``file_glob`` from a landing directory, recursively.

    Each file must contain all its columns. The stream fails if a column comes from a Hive-style
    ``name=value`` partition directory.
    """
    reader = (
        _build_stream_reader(spark, pace)
        .option("pathGlobFilter", file_glob)
        .schema(schema)
    )
    df = reader.parquet(_to_stream_source_path(spark, landing))
    file_path = F.col("_metadata.file_path")
    is_partitioned = file_path.contains("=") & file_path.rlike(
        f"/({'|'.join(df.columns)})="
    )
    return refusing(df, is_partitioned, "leaves a column to the name of its folder")


def stream_lines(spark: SparkSession, landing: str, pace: TriggerConfig) -> DataFrame:
    """Stream ``file_name`` and ``line`` from the files in a landing directory, recursively.

    The format is detected per file: ``*.parquet`` is read as archived lines, anything else as text.
    """
    parquet_df = stream_table(
        spark, landing, schemas.LINES_SCHEMA, pace, f"*{PARQUET_SUFFIX}"
    )
    text_df = _build_stream_reader(spark, pace).text(
        _to_stream_source_path(spark, landing)
    )
    text_df = require_text_files(
        text_df.filter(~F.col("_metadata.file_name").endswith(PARQUET_SUFFIX))
    )
    return select_lines(text_df).unionByName(select_lines(parquet_df))


@contextmanager
def _with_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that are not already set on the session."""
    with _settings_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def start_and_wait(
    spark: SparkSession, writer: DataStreamWriter, output: str, pace: TriggerConfig
) -> None:
    """Start or resume a streaming query and block until it finishes or is stopped."""
    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    checkpoint = filesystem.join(output, "_checkpoint")
    settings = {
        **_STATE_STORE_SETTINGS,
        "spark.sql.shuffle.partitions": str(get_parallelism(spark)),
    }
    # The query copies the session config at startup, so the settings are only needed until then.
    with _with_default_settings(spark, settings):
        query = (
            writer.trigger(**trigger).option("checkpointLocation", checkpoint).start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def for_each_batch(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output: str,
    pace: TriggerConfig,
    *,
    cached: bool = True,
) -> None:
    """Run a stream in update mode, passing each micro-batch and its ID to ``write_batch``.

    The last batch may be replayed after a restart, so ``write_batch`` must be idempotent.
    ``cached=False`` is safe if the stream is stateless or ``write_batch`` evaluates the batch
    exactly once.
    """

    def write_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits a batch's state when it is evaluated. That must happen exactly once,
        # whether ``write_batch`` reads the batch several times or skips it on replay.
        batch_df.persist().count()
        try:
            write_batch(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    writer = stream.writeStream.outputMode("update").foreachBatch(
        write_cached_batch if cached else write_batch
    )
    start_and_wait(stream.sparkSession, writer, output, pace)

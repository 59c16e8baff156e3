"""SparkSession setup for the CLI. The library itself works with any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike Spark's default INT96, this type has min/max statistics that let scans skip old files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "storelens", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master and resources come from ``spark-submit``."""
    merged_settings = {**DEFAULT_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


def get_parallelism(spark: SparkSession) -> int:
    """Return the partition count for work that adaptive query execution (AQE) cannot resize.

    Uses ``spark.sql.shuffle.partitions`` if explicitly set, otherwise the number of cores.
    On a cluster, executors may still be starting, so that setting's default is the lower bound.
    """
    conf_key = "spark.sql.shuffle.partitions"
    sc = spark.sparkContext
    if configured := spark.conf.get(conf_key, None):
        return int(configured)
    min_partitions = (
        1 if sc.master.startswith("local") else int(spark.conf.get(conf_key))
    )
    return max(sc.defaultParallelism, min_partitions)

"""Scratch space in the cluster's shared checkpoint directory.

Data written here survives executor loss and is deleted when the application exits.
"""

from __future__ import annotations

import tempfile
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from storelens import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_folders: WeakKeyDictionary[DataFrame, filesystem.ManagedDirectory] = (
    WeakKeyDictionary()
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="storelens-"))
    return sc.getCheckpointDir()


def _get_scratch_folder(spark: SparkSession) -> filesystem.ManagedDirectory:
    scratch_dir = filesystem.ManagedDirectory(
        spark, get_shared_folder(spark), "storelens"
    )
    scratch_dir.remove_at_exit()
    return scratch_dir


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory. The path does not exist yet."""
    return filesystem.join(_get_scratch_folder(spark).path, label)


def materialize(df: DataFrame) -> DataFrame:
    """Evaluate ``df`` once and truncate its lineage by writing it to the shared directory.

    Unlike ``checkpoint()``, a Parquet table gives the planner accurate size statistics, so join
    estimates do not compound in iterative jobs. It also allows column pruning downstream.
    """
    spark = df.sparkSession
    scratch_dir = _get_scratch_folder(spark)
    path = filesystem.join(scratch_dir.path, "rows")
    df.write.parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _folders[materialized_df] = scratch_dir
    return materialized_df


def materialize_with_metrics(df: DataFrame, *metrics: Column) -> tuple[DataFrame, list]:
    """Like :func:`materialize`, but also return the ``metrics`` observed during the write."""
    observation = Observation()
    named_metrics = {f"figure_{index}": metric for index, metric in enumerate(metrics)}
    materialized_df = materialize(
        df.observe(
            observation, *[named_metrics[name].alias(name) for name in named_metrics]
        )
    )
    values = observation.get
    return materialized_df, [values[name] for name in named_metrics]


def release(*materialized_dfs: DataFrame) -> None:
    """Delete the files backing results of :func:`materialize`. They must not be read afterwards."""
    for df in materialized_dfs:
        _folders.pop(df).remove()

"""Shared model utilities: the held-out split, evaluation metrics and output directory layout.

A model's output directory contains the ``model``, its ``predictions`` and its ``score``. The score
is a single row with a metric on the held-out data and the same metric for a naive baseline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens import filesystem
from storelens.functions.columns import ColumnOrName
from storelens.sinks.output import write_table

_SCORE_SCHEMA = "metric string, held_out_rows bigint, score double, baseline double"

# Weight of the synthetic rows that act as a prior. They only matter when real data is lacking.
PRIOR_WEIGHT = 1e-6


def is_held_out(text: ColumnOrName) -> Column:
    """Flag about 20% of texts as held out, by length so duplicates never leak across the split."""
    return F.length(text) % 5 == 0


def clip(value: ColumnOrName, low: float, high: float) -> Column:
    """Clip the value to the range ``[low, high]``."""
    return F.greatest(F.lit(float(low)), F.least(F.lit(float(high)), value))


def model_path(output_dir: str, *parts: str) -> str:
    """Return the path of the model, or one of its components, in the output directory."""
    return filesystem.join(output_dir, "model", *parts)


def write_predictions(predictions: DataFrame, output_dir: str) -> DataFrame:
    """Write the predictions to the output directory and return the stored table."""
    return write_table(predictions, filesystem.join(output_dir, "predictions"))


def _write_score(metrics: DataFrame, metric_name: str, output_dir: str) -> None:
    score_df = metrics.toDF("held_out_rows", "score", "baseline").fillna(
        {"held_out_rows": 0}
    )
    score_df.withColumn("metric", F.lit(metric_name)).write.json(
        filesystem.join(output_dir, "score")
    )


def record_accuracy(held_out: DataFrame, output_dir: str) -> None:
    """Record the accuracy of the model and of a majority-class baseline.

    ``held_out`` must have the ``actual`` and ``predicted`` labels, and their row count in ``rows``.
    """
    n_rows = F.sum("rows")
    n_correct = F.sum(
        F.when(F.col("actual") == F.col("predicted"), F.col("rows")).otherwise(0)
    )
    label_counts = held_out.groupBy("actual").agg(
        n_rows.alias("rows"), n_correct.alias("right")
    )
    accuracy = F.try_divide(F.sum("right"), n_rows)
    baseline = F.try_divide(F.max("rows"), n_rows)
    metrics = label_counts.agg(n_rows, accuracy, baseline)
    _write_score(metrics, "accuracy", output_dir)


def record_rmse(examples: DataFrame, output_dir: str) -> None:
    """Record the RMSE of the model and of a baseline that always predicts the training mean.

    ``examples`` must have ``held_out`` and ``predicted``, plus summary statistics of each example's
    true values: their count (``rows``), mean (``actual``) and ``variance``.
    """

    def weighted_mean(value: Column, held_out: bool = True) -> Column:
        weight = F.when(F.col("held_out") == held_out, F.col("rows"))
        return F.try_divide(F.sum(weight * value), F.sum(weight))

    actual = F.col("actual")
    variance = F.col("variance")
    train_mean = weighted_mean(actual, held_out=False)
    baseline_mse = (
        weighted_mean(actual * actual + variance)
        - 2 * train_mean * weighted_mean(actual)
        + train_mean * train_mean
    )
    metrics = examples.agg(
        F.sum(F.when(F.col("held_out"), F.col("rows"))),
        F.sqrt(weighted_mean(F.pow(actual - F.col("predicted"), 2) + variance)),
        F.sqrt(F.abs(baseline_mse)),
    )
    _write_score(metrics, "rmse", output_dir)


def record_weighted_mae(held_out: DataFrame, output_dir: str) -> None:
    """Record the mean absolute error of ``predicted`` and of ``baseline`` against ``actual``.

    Rows are weighted by the ``weight`` column.
    """
    mae_aggs = [
        F.sum(F.col("weight") * F.abs(F.col(prediction_col) - F.col("actual")))
        / F.sum("weight")
        for prediction_col in ("predicted", "baseline")
    ]
    _write_score(held_out.agg(F.count("*"), *mae_aggs), "weighted_mae", output_dir)


def read_score(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read a model's recorded ``metric``, ``held_out_rows``, ``score`` and ``baseline``."""
    return spark.read.schema(_SCORE_SCHEMA).json(filesystem.join(output_dir, "score"))

"""Weighted least squares for two-way fixed effects: ``value = subject level + setting effect``.

Subjects and settings may both be too numerous for one machine, so the solution stays in a
DataFrame. Levels are eliminated and effects are solved by preconditioned conjugate gradients, with
one pass over the cells per iteration. Starting from zero, each iteration keeps the weighted mean
effect at zero within each connected component of subjects and settings, making the solution unique.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.operators.skew import lookup_join
from storelens.workspace import materialize_with_metrics, release

_STATE_COLS = ("effect", "residual", "direction")

# Floating-point error keeps residuals from falling much below this fraction of the largest values.
_ROUNDING_EPSILON = 1e-14


class NotConvergedError(RuntimeError):
    """Raised when the solver does not converge within the iteration limit."""


def _weighted_mean(column: Column) -> Column:
    return F.sum(F.col("weight") * column) / F.sum("weight")


def _excess_by_setting(
    cells: DataFrame, value_col: str, *passthrough_cols: str
) -> DataFrame:
    """Sum each setting's ``weight`` and weighted deviations from the subject means (``excess``)."""
    subject_means = cells.groupBy("subject").agg(
        _weighted_mean(F.col(value_col)).alias("mean")
    )
    weighted_deviation = F.sum(F.col("weight") * (F.col(value_col) - F.col("mean")))
    return (
        lookup_join(cells, subject_means, ["subject"])
        .groupBy("setting", *passthrough_cols)
        .agg(F.sum("weight").alias("weight"), weighted_deviation.alias("excess"))
    )


def _inner_product(left: str, right: str) -> Column:
    return F.sum(F.col(left) * F.col(right) / F.col("weight"))


def _step(
    cells: DataFrame, state: DataFrame, error_threshold: float
) -> tuple[DataFrame, DataFrame, float]:
    """Run one conjugate gradient iteration, updating the effects along the search direction.

    Returns a materialized DataFrame, the new state derived only from it, and the squared error.
    """
    materialized, (error, cross_term, excess_norm_sq, curvature) = (
        materialize_with_metrics(
            _excess_by_setting(
                lookup_join(cells, state, ["setting"]), "direction", *_STATE_COLS
            ),
            _inner_product("residual", "residual"),
            _inner_product("residual", "excess"),
            _inner_product("excess", "excess"),
            F.sum(F.col("direction") * F.col("excess")),
        )
    )
    if error <= error_threshold:
        return materialized, materialized.select(state.columns), error
    step_size = error / curvature
    new_error = max(
        error - 2 * step_size * cross_term + step_size * step_size * excess_norm_sq, 0.0
    )
    residual = F.col("residual") - step_size * F.col("excess")
    new_state = materialized.select(
        "setting",
        (F.col("effect") + step_size * F.col("direction")).alias("effect"),
        residual.alias("residual"),
        (residual / F.col("weight") + new_error / error * F.col("direction")).alias(
            "direction"
        ),
    )
    return materialized, new_state, new_error


def fit_two_way(
    cells: DataFrame, tolerance: float = 1e-8, max_steps: int = 1000
) -> DataFrame:
    """Return each ``subject`` with its ``weight``, unadjusted ``mean`` and fitted ``level``.

    ``cells`` has one row per ``subject`` and ``setting``, with a positive ``weight`` and the cell's
    mean ``value``. ``tolerance`` is relative to the typical magnitude of the values, so a single
    outlier does not cause premature convergence.
    """
    cells, (total_weight, value_scale, sum_squares) = materialize_with_metrics(
        cells.select("subject", "setting", "weight", "value"),
        F.zeroifnull(F.sum("weight")),
        F.zeroifnull(F.exp(F.avg(F.log1p(F.abs("value"))))),
        F.zeroifnull(F.sum(F.col("weight") * F.pow("value", 2))),
    )
    error_threshold = max(
        total_weight * (tolerance * value_scale) ** 2,
        sum_squares * _ROUNDING_EPSILON**2,
    )
    state = _excess_by_setting(cells, "value").select(
        "setting",
        F.lit(0.0).alias("effect"),
        F.col("excess").alias("residual"),
        (F.col("excess") / F.col("weight")).alias("direction"),
    )
    error, n_steps, to_release = sum_squares, 0, []
    while error > error_threshold:
        if n_steps == max_steps:
            raise NotConvergedError(
                f"no fit to a tolerance of {tolerance} in {max_steps} steps"
            )
        materialized, state, error = _step(cells, state, error_threshold)
        release(*to_release)
        n_steps, to_release = n_steps + 1, [materialized]
    return (
        lookup_join(cells, state, ["setting"])
        .groupBy("subject")
        .agg(
            F.sum("weight").alias("weight"),
            _weighted_mean(F.col("value")).alias("mean"),
            _weighted_mean(F.col("value") - F.col("effect")).alias("level"),
        )
    )

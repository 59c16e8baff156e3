"""Monthly late-flight rate forecasts by airline and airport.

The log-odds of a late flight are the overall log-odds plus additive month, airline and airport
effects. Each effect is fitted to the residuals of the previous ones. The model stores one table per
factor, and values unseen in training have zero effect.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.models import evaluation
from storelens.models.evaluation import model_path
from storelens.operators import punctuality
from storelens.operators.skew import lookup_join
from storelens.sinks.output import validate_output_path, write_table
from storelens.sources.files import Paths
from storelens.sources.tables import read_flights, get_table_path
from storelens.workspace import materialize, new_scratch_path

FACTORS = ("month", "airline", "airport")

# Pseudocount added to both late and on-time flights to shrink effects based on small samples.
_SMOOTHING = 5.0

# Keeps the log-odds finite when the late rate is exactly 0 or 1.
_MARGIN = 1e-9


@dataclass(frozen=True)
class LateModel:
    """The overall late-flight rate and one ``effect`` table per factor."""

    overall_share: float
    effects: Mapping[str, DataFrame]

    @classmethod
    def load(cls, spark: SparkSession, output_dir: str) -> LateModel:
        """Load the model from the output directory of :func:`run_late_forecast`."""
        effects = {
            factor: spark.read.parquet(model_path(output_dir, factor))
            for factor in FACTORS
        }
        return cls(
            spark.read.parquet(model_path(output_dir, "overall")).first().share, effects
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_pct`` to a DataFrame with month, airline and airport columns."""
        late_rate = min(max(self.overall_share, _MARGIN), 1 - _MARGIN)
        scored = df.withColumn("_odds", F.lit(math.log(late_rate / (1 - late_rate))))
        for factor, effects in self.effects.items():
            log_odds = F.col("_odds") + F.zeroifnull("effect")
            scored = lookup_join(scored, effects, [factor], "left")
            scored = scored.withColumn("_odds", log_odds).drop("effect")
        predicted_pct = 100 / (1 + F.exp(-F.col("_odds")))
        return scored.select(*df.columns, predicted_pct.alias("predicted_pct"))


def _log_odds(n_late: Column) -> Column:
    return F.log((n_late + _SMOOTHING) / (F.sum("n_flights") - n_late + _SMOOTHING))


def _train(monthly_totals: DataFrame, output: str) -> LateModel:
    late_rate = F.coalesce(F.sum("n_late") / F.sum("n_flights"), F.lit(0.5)).alias(
        "share"
    )
    overall = write_table(monthly_totals.agg(late_rate), model_path(output, "overall"))
    model = LateModel(overall.first().share, {})
    expected_late = F.sum(F.col("n_flights") * F.col("predicted_pct") / 100)
    effect = (_log_odds(F.sum("n_late")) - _log_odds(expected_late)).alias("effect")
    for factor in FACTORS:
        factor_effects = model.predict(monthly_totals).groupBy(factor).agg(effect)
        effects = {
            **model.effects,
            factor: write_table(factor_effects, model_path(output, factor)),
        }
        model = LateModel(model.overall_share, effects)
    return model


def run_late_forecast(spark: SparkSession, flights: Paths, output: str) -> DataFrame:
    """Train on all years but the latest, save the model, and return the latest year's forecasts."""
    validate_output_path(spark, output)
    valid_flights = read_flights(spark, flights).filter(punctuality.has_valid_month())
    monthly_totals = materialize(
        punctuality.compute_late_totals(valid_flights, "year", *FACTORS)
    )
    latest_year = F.lit(monthly_totals.agg(F.max("year")).first()[0])
    model = _train(monthly_totals.filter(F.col("year") < latest_year), output)

    held_out = monthly_totals.filter(F.col("year") == latest_year).select(
        "airport",
        "airline",
        "month",
        "n_flights",
        punctuality.late_pct().alias("late_pct"),
    )
    predictions = evaluation.write_predictions(model.predict(held_out), output)
    eval_df = predictions.select(
        F.col("late_pct").alias("actual"),
        F.col("predicted_pct").alias("predicted"),
        F.lit(100 * model.overall_share).alias("baseline"),
        F.col("n_flights").alias("weight"),
    )
    evaluation.record_weighted_mae(eval_df, output)
    return predictions


def query_airline_late_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the latest year's monthly late-flight rate for each airline and airport."""
    flights = get_table_path(data_dir, "flights")
    return run_late_forecast(spark, flights, new_scratch_path(spark, "forecast"))

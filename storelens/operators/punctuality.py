"""Shared transformations for flight reports. Each input record summarizes a group of flights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ARRIVALS, DEPARTURES = "A", "D"


def has_direction() -> Column:
    """Check whether a record's direction is either arrivals or departures."""
    return F.col("direction").isin(ARRIVALS, DEPARTURES)


def has_valid_month() -> Column:
    """Check whether a record's month is between 1 and 12."""
    return F.col("month").between(1, 12)


def _filter_valid_flights(flights: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    is_valid = F.col("n_flights") > 0
    for key in keys:
        is_valid &= F.col(key).isNotNull()
    return flights.filter(is_valid)


def compute_delay_totals(flights: DataFrame, *keys: str) -> DataFrame:
    """Sum ``n_flights`` and ``delay_minutes`` per group.

    Only records with non-null keys, a positive flight count and a finite mean delay are included.
    """
    return (
        get_delay_records(flights, *keys)
        .groupBy(*keys)
        .agg(
            F.sum("n_flights").alias("n_flights"),
            F.sum("delay_minutes").alias("delay_minutes"),
        )
    )


def get_delay_records(flights: DataFrame, *keys: str) -> DataFrame:
    """Return valid delay records, each with the total ``delay_minutes`` across its flights."""
    # Spark orders NaN above infinity, so this also filters out NaN.
    is_finite = F.abs("avg_delay") < float("inf")
    valid_df = _filter_valid_flights(flights, keys).filter(is_finite)
    return valid_df.withColumn("delay_minutes", F.col("avg_delay") * F.col("n_flights"))


def mean_delay() -> Column:
    """Return the flight-weighted mean delay for a row from :func:`compute_delay_totals`."""
    return F.col("delay_minutes") / F.col("n_flights")


def late_count_aggs() -> list[Column]:
    """Return aggregate expressions that sum ``n_flights`` and ``n_late``."""
    return [F.sum(name).alias(name) for name in ("n_flights", "n_late")]


def compute_late_totals(flights: DataFrame, *keys: str) -> DataFrame:
    """Sum ``n_flights`` and ``n_late`` per group.

    Only records with non-null keys, ``n_flights > 0`` and ``0 <= n_late <= n_flights`` are included.
    """
    valid_df = _filter_valid_flights(flights, keys).filter(
        F.col("n_late").between(0, F.col("n_flights"))
    )
    return valid_df.groupBy(*keys).agg(*late_count_aggs())


def late_pct() -> Column:
    """Return the percentage of late flights, multiplying first so that rounding occurs only once."""
    return F.lit(100.0) * F.col("n_late") / F.col("n_flights")

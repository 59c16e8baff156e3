"""Write the airport delay and airline lateness reports as sorted text from monthly flight data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.plans.flights import (
    MIN_LATE_PCT,
    compute_airline_late_share,
    compute_airport_delay,
)
from storelens.sinks.output import validate_output_path
from storelens.sinks.reports import KeyStyle, ReportFormat, publish_report
from storelens.sources.files import Paths
from storelens.sources.tables import read_flights, get_table_path
from storelens.workspace import new_scratch_path

DELAY_FORMAT = ReportFormat(
    ("airport",), ("avg_arrival_delay", "avg_departure_delay"), ",", KeyStyle.PLAIN
)
LATE_SHARE_FORMAT = ReportFormat(("airline", "year"), ("late_pct",))


def run_airport_delay(
    spark: SparkSession, flight_paths: Paths, output: str, *, replace: bool = False
) -> DataFrame:
    """Write each airport's mean arrival and departure delay, and return the rows written."""
    validate_output_path(spark, output, flight_paths, replace=replace)
    report = compute_airport_delay(read_flights(spark, flight_paths))
    return publish_report(report, output, DELAY_FORMAT, replace).drop("line")


def run_airline_late_share(
    spark: SparkSession,
    flight_paths: Paths,
    output: str,
    *,
    min_pct: float = MIN_LATE_PCT,
    replace: bool = False,
) -> DataFrame:
    """Write and return the airline-year pairs with at least ``min_pct`` percent of flights late."""
    validate_output_path(spark, output, flight_paths, replace=replace)
    report = compute_airline_late_share(read_flights(spark, flight_paths), min_pct)
    return publish_report(report, output, LATE_SHARE_FORMAT, replace).drop("line")


def query_airport_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the report of mean arrival and departure delay per airport."""
    return run_airport_delay(
        spark, get_table_path(data_dir, "flights"), new_scratch_path(spark, "delay")
    )


def query_airline_late_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the report of airline-year pairs with at least half of all flights late."""
    flight_path = get_table_path(data_dir, "flights")
    return run_airline_late_share(spark, flight_path, new_scratch_path(spark, "late"))

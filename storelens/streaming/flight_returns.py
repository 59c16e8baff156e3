"""Validate incoming flight returns and write the valid ones partitioned by year and month."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.sinks.partitioned import PartitionedTable
from storelens.sources.schemas import FLIGHTS_SCHEMA
from storelens.sources.tables import get_table_path
from storelens.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    for_each_batch,
    stream_table,
)

ACCEPTED, BAD_PERIOD = "accepted", "bad_period"


def classify_flight_return() -> Column:
    """Return a status column naming the first failed validation check, or ``accepted``."""
    checks = {
        BAD_PERIOD: F.col("year").isNotNull() & F.col("month").between(1, 12),
        "missing_name": F.col("airport").isNotNull() & F.col("airline").isNotNull(),
        "bad_direction": F.col("direction").isin("A", "D"),
        "bad_count": F.col("n_late").between(0, F.col("n_flights")),
        "bad_delay": F.abs("avg_delay") < math.inf,
    }
    failures = [
        F.when(~is_valid.eqNullSafe(True), status)
        for status, is_valid in checks.items()
    ]
    return F.coalesce(*failures, F.lit(ACCEPTED))


def get_flight_return_tables(
    spark: SparkSession, output: str
) -> tuple[PartitionedTable, PartitionedTable]:
    """Return the accepted table (partitioned by year and month) and the quarantine (by status)."""
    quarantine_schema = f"{FLIGHTS_SCHEMA}, status string"
    return (
        PartitionedTable(
            spark, get_table_path(output, "flights"), FLIGHTS_SCHEMA, ["year", "month"]
        ),
        PartitionedTable(
            spark, get_table_path(output, "quarantine"), quarantine_schema, ["status"]
        ),
    )


def summarize_flight_returns(flight_returns: DataFrame) -> DataFrame:
    """Return the row count and total flights per ``period`` and ``status``."""
    year_month = F.concat_ws("-", "year", F.lpad("month", 2, "0"))
    period = F.when(F.col("status") == BAD_PERIOD, "unknown").otherwise(year_month)
    return flight_returns.groupBy(period.alias("period"), "status").agg(
        F.count("*").alias("n_rows"),
        F.sum(F.greatest("n_flights", F.lit(0))).alias("n_flights"),
    )


def run_flight_returns_load(
    spark: SparkSession,
    landing: str,
    output: str,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Load each Parquet file once, partitioning valid returns by month and quarantining the rest.

    ``output`` becomes a data directory with a ``flights`` table that the reports can read.
    Late-arriving rows are appended to the partition of their reporting month. Returns the result of
    :func:`summarize_flight_returns` for all rows in both tables.
    """
    accepted_table, quarantine_table = get_flight_return_tables(spark, output)

    def write_batch(flight_returns: DataFrame, batch_id: int) -> None:
        accepted_table.append(
            batch_id, flight_returns.filter(F.col("status") == ACCEPTED)
        )
        quarantine_table.append(
            batch_id, flight_returns.filter(F.col("status") != ACCEPTED)
        )

    accepted_table.settle()
    quarantine_table.settle()
    classified = stream_table(spark, landing, FLIGHTS_SCHEMA, pace).withColumn(
        "status", classify_flight_return()
    )
    for_each_batch(classified, write_batch, output, pace)
    valid_returns = accepted_table.read().withColumn("status", F.lit(ACCEPTED))
    return summarize_flight_returns(valid_returns.unionByName(quarantine_table.read()))

"""Airport and airline punctuality. Names are not normalized and records are not deduplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.operators import punctuality
from storelens.operators.punctuality import (
    compute_delay_totals,
    late_pct,
    compute_late_totals,
    mean_delay,
)
from storelens.operators.ranking import with_running_totals
from storelens.operators.skew import salt
from storelens.operators.two_way_effects import fit_two_way
from storelens.sources.tables import read_table
from storelens.workspace import materialize

# Minimum percentage of late flights for an airline's year to be flagged.
MIN_LATE_PCT = 50.0


def compute_airport_delay(flights: DataFrame) -> DataFrame:
    """Return each airport's flight-weighted mean delay per direction, or null if it has no data."""

    def mean_delay_for(direction: str) -> Column:
        matches_direction = F.col("direction") == direction
        minutes, count = (
            F.when(matches_direction, F.col(name))
            for name in ("delay_minutes", "n_flights")
        )
        return F.sum(minutes) / F.sum(count)

    delay_records = punctuality.get_delay_records(
        flights.filter(punctuality.has_direction()), "airport"
    )
    return delay_records.groupBy("airport").agg(
        mean_delay_for(punctuality.ARRIVALS).alias("avg_arrival_delay"),
        mean_delay_for(punctuality.DEPARTURES).alias("avg_departure_delay"),
    )


def compute_airline_late_share(
    flights: DataFrame, min_pct: float = MIN_LATE_PCT
) -> DataFrame:
    """Return the airlines and years in which at least ``min_pct`` percent of flights were late."""
    flagged_years = compute_late_totals(flights, "airline", "year").filter(
        late_pct() >= min_pct
    )
    return flagged_years.select("airline", "year", late_pct().alias("late_pct"))


def airport_delay_trend(flights: DataFrame) -> DataFrame:
    """Compute monthly, trailing 12-month and prior-year mean delay per airport and direction.

    The windows run over monthly totals, so even a hub's partition has only twelve rows per year.
    """
    valid_flights = flights.filter(
        punctuality.has_direction() & punctuality.has_valid_month()
    )
    keys = ["airport", "direction", "year", "month"]
    month_number = F.col("year") * 12 + F.col("month")
    monthly_window = Window.partitionBy("airport", "direction").orderBy(month_number)

    def mean_delay_over(start_offset: int, end_offset: int) -> Column:
        window = monthly_window.rangeBetween(start_offset, end_offset)
        return F.sum("delay_minutes").over(window) / F.sum("n_flights").over(window)

    return compute_delay_totals(valid_flights, *keys).select(
        *keys,
        "n_flights",
        mean_delay().alias("month_delay"),
        mean_delay_over(-11, 0).alias("trailing_delay"),
        mean_delay_over(-12, -12).alias("prior_year_delay"),
    )


def airline_late_ranking(flights: DataFrame) -> DataFrame:
    """Rank airlines per year by descending late percentage, including the prior year's percentage.

    Ties share a rank. Ranks are computed over the distinct percentages in buckets of 0.01
    percentage points, so no single task ranks a whole year.
    """
    late_rates = materialize(
        compute_late_totals(flights, "airline", "year").withColumn(
            "late_pct", late_pct()
        )
    )
    ranks = with_running_totals(
        late_rates.groupBy("year", "late_pct").count(),
        ["year"],
        ["count"],
        block=F.floor(F.col("late_pct") * 100),
        order="late_pct",
    ).select("year", "late_pct", (F.col("count_after") + 1).alias("place"))
    prior_year_window = (
        Window.partitionBy("airline").orderBy("year").rangeBetween(-1, -1)
    )
    return (
        late_rates.withColumn(
            "prior_late_pct", F.max("late_pct").over(prior_year_window)
        )
        .join(ranks, ["year", "late_pct"])
        .select("airline", "year", "n_flights", "late_pct", "place", "prior_late_pct")
    )


def airline_late_streaks(
    flights: DataFrame, min_pct: float = MIN_LATE_PCT
) -> DataFrame:
    """Find each airline's streaks of years at or above ``min_pct``, with their late percentages."""
    flagged_years = compute_late_totals(flights, "airline", "year").filter(
        late_pct() >= min_pct
    )
    # Gaps and islands: year minus row number is constant across consecutive years.
    streak_id = F.col("year") - F.row_number().over(
        Window.partitionBy("airline").orderBy("year")
    )
    return (
        flagged_years.withColumn("streak", streak_id)
        .groupBy("airline", "streak")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.count("*").alias("n_years"),
            *punctuality.late_count_aggs(),
        )
        .select(
            "airline",
            "first_year",
            "last_year",
            "n_years",
            late_pct().alias("late_pct"),
        )
    )


def airline_vs_airport_delay(flights: DataFrame) -> DataFrame:
    """Compare each airline's mean delay at an airport with that of all other airlines there.

    The other airlines' totals are summed from the preceding and following rows, in salted blocks.
    Subtracting from the airport total would lose precision when the airline's own delay is huge.
    """
    delay_totals = compute_delay_totals(flights, "airport", "airline")
    measures = ["n_flights", "delay_minutes"]
    other_flights, other_minutes = (
        F.col(f"{m}_before") + F.col(f"{m}_after") for m in measures
    )
    running_totals = with_running_totals(
        delay_totals,
        ["airport"],
        measures,
        block=salt(delay_totals, "airline"),
        order="airline",
    )
    return running_totals.select(
        "airport",
        "airline",
        "n_flights",
        (F.col("n_flights") / (F.col("n_flights") + other_flights)).alias(
            "flight_share"
        ),
        mean_delay().alias("own_delay"),
        F.try_divide(other_minutes, other_flights).alias("others_delay"),
    )


def compute_airline_adjusted_delay(flights: DataFrame) -> DataFrame:
    """Compute each airline's mean delay, both raw and adjusted for airport effects.

    Delay is modeled as an airline effect plus an airport effect, weighted by flight count, so
    airlines are not penalized for serving congested airports.
    """
    observations = compute_delay_totals(flights, "airline", "airport").select(
        F.col("airline").alias("subject"),
        F.col("airport").alias("setting"),
        F.col("n_flights").alias("weight"),
        mean_delay().alias("value"),
    )
    return fit_two_way(observations).toDF(
        "airline", "n_flights", "raw_delay", "adjusted_delay"
    )


def query_airport_delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly, trailing 12-month and prior-year mean delay per airport and direction."""
    return airport_delay_trend(read_table(spark, data_dir, "flights"))


def query_airline_late_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airlines per year by percentage of late flights."""
    return airline_late_ranking(read_table(spark, data_dir, "flights"))


def query_airline_late_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of years in which at least half of an airline's flights were late."""
    return airline_late_streaks(read_table(spark, data_dir, "flights"))


def query_airline_vs_airport_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each airline's mean delay with that of other airlines at the same airport."""
    return airline_vs_airport_delay(read_table(spark, data_dir, "flights"))


def query_airline_adjusted_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airline's mean delay adjusted for airport effects."""
    return compute_airline_adjusted_delay(read_table(spark, data_dir, "flights"))

"""As-of joins and validity intervals over per-key time series of any length.

Each series is bucketed by UTC day. One window runs within each day, and a second runs over daily
summaries to carry state across day boundaries, so no task sorts the full history of a hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.columns import ColumnOrName
from storelens.functions.times import DAY, time_bucket_index


def _day(time_col: str) -> Column:
    # A nullable join key would add a not-null filter to one side, forcing a separate scan.
    return F.coalesce(time_bucket_index(time_col, DAY), F.lit(0))


def _previous_non_null(
    value: ColumnOrName, partition_cols: list[str], order_by: Column
) -> Column:
    """Return the last non-null value before the current row in the given order."""
    window = Window.partitionBy(*partition_cols).orderBy(order_by)
    return F.last(value, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )


def as_of_join(
    rows: DataFrame, changes: DataFrame, key: str, time_col: str, value_col: str
) -> DataFrame:
    """Add ``value_col`` from the key's latest change at or before each row's time, else null.

    Both inputs must have the ``key`` and ``time_col`` columns. Timestamp ties resolve to the maximum
    value. Values are forward-filled over distinct timestamps, which avoids a range join.
    """
    day_keys = [key, "_day"]
    timeline = (
        changes.select(key, time_col, value_col)
        .unionByName(rows.select(key, time_col), allowMissingColumns=True)
        .groupBy(key, time_col)
        .agg(F.max(value_col).alias(value_col))
        .withColumn("_day", _day(time_col))
    )
    change_time = F.when(F.col(value_col).isNotNull(), F.col(time_col))
    day_start_values = (
        timeline.groupBy(*day_keys)
        .agg(F.max_by(value_col, change_time).alias(value_col))
        .select(
            *day_keys,
            _previous_non_null(value_col, [key], F.asc("_day")).alias("_morning"),
        )
    )
    effective_value = F.coalesce(
        value_col, _previous_non_null(value_col, day_keys, F.asc(time_col)), "_morning"
    ).alias(value_col)
    return rows.join(
        timeline.join(day_start_values, day_keys).select(
            key, time_col, effective_value
        ),
        [key, time_col],
        "left",
    )


def build_validity_intervals(
    observations: DataFrame, key: str, time_col: str, state_col: str
) -> DataFrame:
    """Collapse consecutive equal states into SCD Type 2 rows: key, state, ``valid_from``, ``valid_to``.

    Observations must be unique per key and timestamp, with non-null states. Each interval ends
    where the next starts, and the last has a null ``valid_to``.
    """
    day_keys = [key, "_day"]
    timestamp = F.col(time_col)
    prev_state = F.lag(state_col).over(Window.partitionBy(*day_keys).orderBy(time_col))
    # The change flag is null for each day's first observation, as it depends on the previous day.
    flagged = observations.withColumn("_day", _day(time_col)).withColumn(
        "_changes", F.col(state_col) != prev_state
    )
    change_time = F.when(F.col("_changes"), timestamp)
    prev_day_end_state = F.lag("evening").over(Window.partitionBy(key).orderBy("_day"))
    first_change_time = F.when(F.col("_opens"), F.col("start")).otherwise(
        F.col("change")
    )
    day_boundaries = (
        flagged.groupBy(*day_keys)
        .agg(
            F.min(timestamp).alias("start"),
            F.min(change_time).alias("change"),
            F.min_by(state_col, timestamp).alias("morning"),
            F.max_by(state_col, timestamp).alias("evening"),
        )
        .withColumn("_opens", ~F.col("morning").eqNullSafe(prev_day_end_state))
        .select(
            *day_keys,
            "_opens",
            _previous_non_null(first_change_time, [key], F.desc("_day")).alias(
                "_later"
            ),
        )
    )
    valid_to = F.coalesce(
        _previous_non_null(change_time, day_keys, F.desc(time_col)), "_later"
    )
    return (
        flagged.join(day_boundaries, day_keys)
        .filter(F.coalesce("_changes", "_opens"))
        .select(
            key, state_col, timestamp.alias("valid_from"), valid_to.alias("valid_to")
        )
    )

"""Many-to-one joins for skewed data, where a single hot key may account for much of the table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.columns import evaluate_once
from storelens.session import get_parallelism

# Use several salts per shuffle partition to even out the imbalance from hash collisions.
_SALTS_PER_PARTITION = 4

# Broadcast limit: this many words with one or two numeric columns take a few megabytes.
_COMMON_KEYS = 100_000


def _hide_partitioning(rows: DataFrame, key: str) -> DataFrame:
    """Return the same rows with their partitioning on ``key`` hidden from the planner."""
    return rows.withColumn(key, evaluate_once(F.col(key)))


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a smaller lookup table so adaptive query execution can always handle skew.

    AQE broadcasts the table if it is small at runtime, and otherwise splits skewed partitions
    across tasks. It skips splitting if the table is already partitioned by the join key, or if a
    downstream operator could reuse the join's partitioning. This function prevents both cases.
    """
    joined = rows.join(_hide_partitioning(lookup, keys[0]), list(keys), how)
    return _hide_partitioning(joined, keys[0])


def lookup_join_by_frequency(
    rows: DataFrame, lookup: DataFrame, key: str, frequency_col: str, how: str = "inner"
) -> DataFrame:
    """Join like :func:`lookup_join` when the most frequent keys (e.g. words) cover most rows.

    ``lookup`` has one row per key, with its frequency in ``frequency_col``. A bounded number of hot
    keys is broadcast regardless of table size, so only rows with other keys are shuffled. Both
    inputs are scanned more than once and should be materialized.
    """
    hot_lookup = F.broadcast(
        lookup.orderBy(F.desc(frequency_col), key).limit(_COMMON_KEYS)
    )
    tail_joined = lookup_join(
        rows.join(hot_lookup, key, "left_anti"), lookup, [key], how
    )
    return rows.join(hot_lookup, key).unionByName(tail_joined)


def salt(rows: DataFrame, *columns: str) -> Column:
    """Hash the columns into a small, deterministic salt that is stable across task retries."""
    return F.pmod(
        F.xxhash64(*columns), _SALTS_PER_PARTITION * get_parallelism(rows.sparkSession)
    )


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], aggs: Sequence[Column], *, spread_by: str
) -> DataFrame:
    """Add group aggregates to each row, like a window, without sending a whole group to one task.

    Rows are salted by ``spread_by``, which should vary within a group. Totals are replicated only
    for the salts present in their group, to avoid inflating small groups.
    """
    salted = rows.withColumn("_salt", salt(rows, spread_by))
    group_totals = salted.groupBy(*keys).agg(
        *aggs, F.collect_set("_salt").alias("_salt")
    )
    replicated_totals = group_totals.withColumn("_salt", F.explode("_salt"))
    return salted.join(replicated_totals, [*keys, "_salt"]).drop("_salt")

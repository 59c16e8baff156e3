"""Rankings, running totals and exact quantiles within groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.workspace import materialize


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    limit: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their 1-based rank in ``rank_col``.

    Spark pushes the ``row_number`` limit down before the shuffle, so a group's task receives only
    the top rows of each input partition.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, rank).filter(F.col(rank_col) <= limit)


def _preceding_and_following_sums(
    keys: Sequence[str], order: str, measures: Sequence[str]
) -> dict[str, Column]:
    # An unbounded-following frame takes quadratic time in Spark, so reverse the sort instead.
    sums = {}
    for suffix, direction in (("before", F.asc), ("after", F.desc)):
        window = Window.partitionBy(*keys).orderBy(direction(order))
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        for measure in measures:
            sums[f"{measure}_{suffix}"] = F.coalesce(
                F.sum(measure).over(preceding), F.lit(0)
            )
    return sums


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    *,
    block: Column,
    order: str,
) -> DataFrame:
    """Add ``<measure>_before`` and ``<measure>_after``: sums of preceding and following group rows.

    Each group is ordered by ``block`` and then by ``order``, which must be unique within it. One
    window runs within each block and another over the per-block totals, so no task sorts an entire
    group. Spark prunes windows whose columns the caller does not use.
    """
    # A nullable join key would add a not-null filter to one side, forcing a separate scan.
    blocked_df = df.withColumn("_block", F.coalesce(block, F.lit(0)))
    within_block = _preceding_and_following_sums([*keys, "_block"], order, measures)
    across_blocks = _preceding_and_following_sums(keys, "_block", measures)
    block_offsets = (
        blocked_df.groupBy(*keys, "_block")
        .agg(*[F.sum(measure).alias(measure) for measure in measures])
        .select(
            *keys,
            "_block",
            *[total.alias(f"_{name}") for name, total in across_blocks.items()],
        )
    )
    totals = [
        (total + F.col(f"_{name}")).alias(name) for name, total in within_block.items()
    ]
    return blocked_df.join(block_offsets, [*keys, "_block"]).select(
        *df.columns, *totals
    )


def partition_by_range(df: DataFrame, order: str) -> DataFrame:
    """Range-partition rows by ``order`` into similarly sized partitions, numbered in ``range_no``.

    The result is materialized because Spark samples the range bounds, which can vary between runs.
    """
    partitioned_df = df.repartitionByRange(order).withColumn(
        "range_no", F.spark_partition_id()
    )
    return materialize(partitioned_df)


def with_row_numbers(
    partitioned_df: DataFrame, order: str, output_col: str
) -> DataFrame:
    """Add global 1-based row numbers to the output of :func:`partition_by_range`.

    ``order`` must be the partitioning column and have unique values. Each range is sorted
    independently, and only row counts are collected to the driver, one per shuffle partition.
    """
    range_counts = dict(partitioned_df.groupBy("range_no").count().collect())
    preceding_counts = (
        range_counts.get(range_no, 0)
        for range_no in range(max(range_counts, default=0))
    )
    offsets = F.lit(list(accumulate(preceding_counts, initial=0))).cast("array<bigint>")
    local_row_number = F.row_number().over(
        Window.partitionBy("range_no").orderBy(order)
    )
    return partitioned_df.withColumn(
        output_col, F.get(offsets, "range_no") + local_row_number
    )


def exact_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, Fraction],
    *,
    block: Column,
) -> DataFrame:
    """Return each group's ``count`` n and, for each probability p, the value at rank ceil(n * p).

    ``histogram`` has one row per group and value, with its ``count``. ``block`` buckets the values
    into ranges and must be non-decreasing in ``value_col``.
    """
    running_totals = with_running_totals(
        histogram, keys, ["count"], block=block, order=value_col
    )
    cumulative_count = F.col("count_before") + F.col("count")
    total_count = cumulative_count + F.col("count_after")
    quantiles = [
        F.min(
            F.when(
                cumulative_count * p.denominator >= total_count * p.numerator,
                F.col(value_col),
            )
        ).alias(name)
        for name, p in probabilities.items()
    ]
    return running_totals.groupBy(*keys).agg(F.sum("count").alias("count"), *quantiles)

"""Batching for incremental processing of an input backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BATCHES = 3


def split_into_batches(
    df: DataFrame, column: str, max_batches: int = DEFAULT_BATCHES
) -> list[DataFrame]:
    """Split rows into at most ``max_batches`` equal-width ranges of a non-null id or timestamp.

    Each batch is merged separately, so an interruption never rolls back earlier batches. Batches
    are plain range filters, which let a scan skip files that belong to other batches.
    """
    if max_batches < 1:
        raise ValueError(f"the number of batches must be at least 1, got {max_batches}")
    min_value, max_value = df.agg(
        F.min(column).cast("bigint"), F.max(column).cast("bigint")
    ).first()
    if min_value is None:
        return []
    step = (max_value - min_value) // max_batches + 1
    batches, remaining_df = [], df
    for upper_bound in range(min_value + step, max_value + 1, step):
        is_in_batch = F.col(column) < F.lit(upper_bound).cast(
            df.schema[column].dataType
        )
        batches.append(remaining_df.filter(is_in_batch))
        remaining_df = remaining_df.filter(~is_in_batch)
    return [*batches, remaining_df]

"""Helpers for applying vectorised Python functions to size-bounded slices of Arrow batches."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

# A task's working memory is a few dozen times the size of a slice or of the longest value,
# whichever is larger.
SLICE_BYTES = 1 << 20

KeepColumns = Sequence[str] | None


def named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def as_valid_utf8(name: str) -> Column:
    """Cast a column to valid UTF-8, substituting the replacement character for invalid bytes."""
    return F.make_valid_utf8(named(name).cast("string"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield slices of about ``SLICE_BYTES``, measured on the first column (a string or a list)."""
    for batch in batches:
        first_col = batch.column(0)
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(first_col.type)
            else pc.binary_length
        )
        sizes = length_fn(first_col).fill_null(0).to_numpy().astype(np.int64)
        slice_ids = (np.cumsum(sizes) - sizes) // SLICE_BYTES
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)
        # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()


def map_slices(
    df: DataFrame, func: Callable[..., dict[str, np.ndarray | pa.Array]], schema: str
) -> DataFrame:
    """Apply ``func`` to the columns of each slice of ``df`` and output the named arrays it returns."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield pa.record_batch(func(*batch.columns))

    return df.mapInArrow(process_batches, schema)


def annotate(
    df: DataFrame,
    input_cols: Sequence[Column],
    func: Callable[..., pa.Array],
    output_col: str,
    output_type: str,
    keep: KeepColumns = None,
) -> DataFrame:
    """Add ``output_col`` by applying ``func`` to ``input_cols``, producing one value per row.

    Spark cannot prune columns through Python, so limit ``keep`` to avoid reading unused columns.
    """
    names = df.columns if keep is None else keep
    passthrough_cols = [name for name in names if name.lower() != output_col.lower()]
    columns = [*input_cols, *map(named, passthrough_cols)]
    source_df = df.select(
        [column.alias(f"_{index}") for index, column in enumerate(columns)]
    )
    n_inputs = len(input_cols)
    data_type = DataType.fromDDL(output_type)
    schema = StructType(
        [*source_df.schema.fields[n_inputs:], StructField("result", data_type)]
    )
    arrow_type = to_arrow_type(data_type)
    arrow_names = schema.names

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            result = func(*batch.columns[:n_inputs]).cast(arrow_type)
            yield pa.record_batch(
                [*batch.columns[n_inputs:], result], names=arrow_names
            )

    return source_df.mapInArrow(process_batches, schema).toDF(
        *passthrough_cols, output_col
    )

"""UTC date and time arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from storelens.functions.columns import ColumnOrName, reusable

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the resolution of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def time_bucket_index(instant: ColumnOrName, bucket_size: timedelta) -> Column:
    """Return the index of the timestamp's fixed-size bucket. Bucket 0 starts at the Unix epoch."""
    epoch_micros = F.unix_micros(instant)
    bucket_micros = F.lit(to_micros(bucket_size))
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, bucket_micros), bucket_micros
    )


@reusable
def utc_date(instant: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket_index(instant, DAY).cast("int"))


def utc_month(instant: ColumnOrName) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(instant), "month")

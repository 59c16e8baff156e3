"""Helpers that apply to columns of any type."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def reusable(build: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize an expression builder. Calls with Column arguments bypass the cache.

    Each expression node takes several Py4J calls to build, and streaming and incremental jobs
    request the same expressions in every batch.
    """
    cached_build = functools.cache(build)

    @functools.wraps(build)
    def wrapper(*args: object, **kwargs: object) -> Column:
        is_cacheable = not any(
            isinstance(value, Column) for value in (*args, *kwargs.values())
        )
        return (cached_build if is_cacheable else build)(*args, **kwargs)

    return wrapper


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive expression so it is evaluated once per row, regardless of later filters.

    Predicate pushdown inlines an expression into every pushed filter, but a generator blocks that
    pushdown. Use the result as a top-level column, one per ``select``.
    """
    return F.explode(F.array(expression))

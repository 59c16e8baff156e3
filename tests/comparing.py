"""Helpers for comparing a DataFrame with a DuckDB query over the same data directory."""

from __future__ import annotations

import importlib.util
import math
from collections.abc import Iterable, Sequence
from datetime import datetime, timezone
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from storelens.registry import all_queries
from storelens.sources.schemas import TABLE_SCHEMAS

QUERIES = all_queries()


def expected_sql(query_name: str) -> str | None:
    """Return the reference SQL from a query's package, or None if it is not defined."""
    module_name = QUERIES[query_name].__module__.rpartition(".")[0] + ".expected_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query_name.upper(), None)


def run_sql(statement: str, data_dir: Path | str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def fetch_sql_rows(statement: str, data_dir: Path | str) -> list[tuple]:
    """Return only the rows from :func:`run_sql`."""
    return run_sql(statement, data_dir)[1]


def _normalize_value(value):
    return value.astimezone(timezone.utc) if isinstance(value, datetime) else value


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [(value is not None, value) for value in row]

    return sorted((tuple(map(_normalize_value, row)) for row in rows), key=sort_key)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected


def assert_rows(result_df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows equal ``expected``, ignoring order and floating-point rounding error."""
    actual = _sort_rows(result_df.collect())
    expected = _sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(
    result_df: DataFrame, statement: str, data_dir: Path | str
) -> None:
    """Assert that the DataFrame has the same columns and rows as the SQL result."""
    columns, rows = run_sql(statement, data_dir)
    assert result_df.columns == columns, f"{result_df.columns} != {columns}"
    assert_rows(result_df, rows)

"""Readers for loaded tables.

A data directory stores each table as ``<name>.parquet``, either a single file or a directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens import filesystem
from storelens.functions.columns import evaluate_once
from storelens.functions.csv_fields import has_malformed_quotes, split_fields, unquoted
from storelens.functions.text import null_if_empty
from storelens.sources import schemas
from storelens.sources.files import Paths, is_text_input, read_input
from storelens.sources.lines import select_lines
from storelens.sources.records import parse_listings, parse_reviews


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in a data directory."""
    return filesystem.join(str(data_dir), f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data directory with its declared schema."""
    path = get_table_path(data_dir, name)
    schema = schemas.TABLE_SCHEMAS[name]
    if filesystem.is_file(spark, path):
        return spark.read.schema(schema).parquet(path)
    return _read_parquet_with_schema(spark, path, schema)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from a data directory, in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def _parse_column_types(schema: str) -> dict[str, str]:
    return dict(column.split() for column in schema.split(", "))


def _conform_to_schema(table: DataFrame, schema: str) -> DataFrame:
    """Cast to the schema. Fails on a missing column, which a reader schema would fill with nulls."""
    casts = [
        f"CAST({name} AS {data_type})"
        for name, data_type in _parse_column_types(schema).items()
    ]
    return table.selectExpr(*casts)


def _read_parquet_with_schema(
    spark: SparkSession, paths: Paths, schema: str
) -> DataFrame:
    input_df = read_input(spark, paths)
    if is_text_input(input_df):
        raise ValueError(f"found no Parquet files in {paths}")
    return _conform_to_schema(input_df, schema)


def _parse_lines_with_schema(lines: DataFrame, schema: str) -> DataFrame:
    """Parse well-formed lines with the schema's field count. Values that fail to cast become null."""
    types = _parse_column_types(schema)
    split_df = lines.select(evaluate_once(split_fields("line")).alias("fields"))
    typed_cols = [
        null_if_empty(unquoted(F.get("fields", index)))
        .try_cast(types[name])
        .alias(name)
        for index, name in enumerate(types)
    ]
    return split_df.filter(
        ~has_malformed_quotes("fields") & (F.size("fields") == len(types))
    ).select(typed_cols)


def _read_table_or_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    input_df = read_input(spark, paths)
    return select_lines(input_df) if is_text_input(input_df) else input_df


def read_listings(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read listings from a loaded table or raw exports as string columns."""
    df = _read_table_or_lines(spark, paths)
    return (
        parse_listings(df)
        if "line" in df.columns
        else _conform_to_schema(df, schemas.LISTINGS_SCHEMA)
    )


def read_reviews(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read reviews from a loaded table or raw exports as string columns."""
    df = _read_table_or_lines(spark, paths)
    return (
        parse_reviews(df)
        if "line" in df.columns
        else _conform_to_schema(df, schemas.REVIEWS_SCHEMA)
    )


def read_review_feed(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read the review feed from Parquet files. The result may contain duplicates."""
    return _read_parquet_with_schema(spark, paths, schemas.REVIEW_FEED_SCHEMA)


def read_listing_updates(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read recrawls of individual listings from Parquet files. The result may contain duplicates."""
    return _read_parquet_with_schema(spark, paths, schemas.LISTING_UPDATES_SCHEMA)


def read_flights(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read flight statistics from a Parquet table or CSV files.

    Every flight report skips rows with a null flight count, which also drops header lines wherever
    they appear.
    """
    df = _read_table_or_lines(spark, paths)
    return (_parse_lines_with_schema if "line" in df.columns else _conform_to_schema)(
        df, schemas.FLIGHTS_SCHEMA
    )

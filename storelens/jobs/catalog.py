"""Build typed and deduplicated catalog tables from a single crawl of listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions import listing_fields
from storelens.functions.numbers import parse_price, to_count
from storelens.functions.text import clean_key, trimmed
from storelens.operators.pricing import is_paid
from storelens.sinks.output import validate_output_path, write_table
from storelens.sources.files import Paths
from storelens.sources.schemas import LISTING_COLUMNS
from storelens.sources.tables import read_listings, get_table_path
from storelens.workspace import new_scratch_path

_MAX_VOTE_DIGITS = 18


def cast_listing_columns(listings: DataFrame) -> DataFrame:
    """Parse listing strings into numeric, date and array columns. Invalid values become null."""
    return listings.select(
        clean_key("app").alias("app"),
        clean_key("category").alias("category"),
        is_paid().alias("is_paid"),
        parse_price().alias("price"),
        listing_fields.parse_stars().alias("rating"),
        to_count(trimmed("reviews")).alias("review_count"),
        listing_fields.parse_size().alias("size_bytes"),
        listing_fields.parse_installs(trimmed("installs")).alias("min_installs"),
        listing_fields.parse_date().alias("last_updated"),
        listing_fields.parse_genres().alias("genres"),
    )


def deduplicate_listings(listings: DataFrame) -> DataFrame:
    """Keep the full row with the most votes for each app, adding its row count as ``listings``.

    Unparseable vote counts rank last. Ties are broken by the remaining columns in ascending order,
    so the result does not depend on input order.
    """
    non_key_columns = [name for name in LISTING_COLUMNS if name != "app"]
    votes = F.coalesce(to_count("reviews", _MAX_VOTE_DIGITS), F.lit(-1))
    top_listing = F.min(F.struct((-votes).alias("fewer_votes"), *non_key_columns))
    return (
        listings.groupBy(clean_key("app").alias("app"))
        .agg(top_listing.alias("best"), F.count("*").alias("listings"))
        .select("app", *[f"best.{name}" for name in non_key_columns], "listings")
    )


def run_typed_catalog(
    spark: SparkSession, listing_paths: Paths, output: str, *, replace: bool = False
) -> DataFrame:
    """Write the listings with typed columns for analysis, and return the table."""
    validate_output_path(spark, output, listing_paths, replace=replace)
    return write_table(
        cast_listing_columns(read_listings(spark, listing_paths)), output, replace
    )


def run_catalog_dedup(
    spark: SparkSession, listing_paths: Paths, output: str, *, replace: bool = False
) -> DataFrame:
    """Write one listing per app, and return the table."""
    validate_output_path(spark, output, listing_paths, replace=replace)
    return write_table(
        deduplicate_listings(read_listings(spark, listing_paths)), output, replace
    )


def query_typed_app_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a catalog of listings with numeric, date and array columns."""
    return run_typed_catalog(
        spark, get_table_path(data_dir, "apps"), new_scratch_path(spark, "catalog")
    )


def query_app_catalog_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a catalog that keeps the listing with the most votes for each app."""
    return run_catalog_dedup(
        spark, get_table_path(data_dir, "apps"), new_scratch_path(spark, "catalog")
    )

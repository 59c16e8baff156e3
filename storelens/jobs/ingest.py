"""Ingest raw exports into Parquet tables and quarantine invalid lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.columns import evaluate_once
from storelens.functions.csv_fields import has_malformed_quotes
from storelens.functions.numbers import parse_polarity, parse_price
from storelens.functions.text import MISSING_VALUE, null_if_empty, trimmed
from storelens.operators.pricing import PAID
from storelens.sinks.output import validate_output_path, publishing, write_table
from storelens.sources import records
from storelens.sources.files import Paths
from storelens.sources.lines import (
    add_line_numbers,
    read_lines,
    read_lines_with_position,
)
from storelens.sources.records import (
    LISTING,
    MALFORMED,
    REVIEW,
    Dialect,
    field,
    is_kind,
)
from storelens.sources.tables import get_table_path
from storelens.workspace import materialize, release, new_scratch_path

# Target table within a data directory for each record kind.
TABLE_NAMES = {LISTING: "apps", REVIEW: "app_reviews", MALFORMED: "quarantine"}


class RejectedLinesError(ValueError):
    """Raised when strict validation finds lines that the jobs would skip or parse incorrectly."""


def _clean_columns(
    df: DataFrame, keys: Sequence[str], **typed_exprs: Column
) -> DataFrame:
    """Trim key columns, convert empty strings to null, and apply ``typed_exprs`` as overrides."""
    string_exprs = {
        name: null_if_empty(trimmed(name) if name in keys else name)
        for name in df.columns
    }
    return df.withColumns({**string_exprs, **typed_exprs})


def clean_listings(listings: DataFrame) -> DataFrame:
    """Trim the app name, category and type, and parse price as a decimal. No rows are dropped."""
    return _clean_columns(listings, ["app", "category", "type"], price=parse_price())


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """Trim the app name and parse polarity as a decimal. No rows are dropped."""
    return _clean_columns(reviews, ["app"], sentiment_polarity=parse_polarity())


def run_ingest_apps(
    spark: SparkSession,
    export_paths: Paths,
    output: str,
    *,
    dialect: Dialect = records.STANDARD_DIALECT,
    replace: bool = False,
) -> DataFrame:
    """Load all listings from the exports into one table, and return it."""
    validate_output_path(spark, output, export_paths, replace=replace)
    listings = records.parse_listings(read_lines(spark, export_paths), dialect)
    return write_table(clean_listings(listings), output, replace)


def run_ingest_reviews(
    spark: SparkSession,
    export_paths: Paths,
    output: str,
    *,
    dialect: Dialect = records.STANDARD_DIALECT,
    replace: bool = False,
) -> DataFrame:
    """Load all reviews from the exports into one table, preserving review text, and return it."""
    validate_output_path(spark, output, export_paths, replace=replace)
    reviews = records.parse_reviews(read_lines(spark, export_paths), dialect)
    return write_table(clean_reviews(reviews), output, replace)


def split_lines(lines: DataFrame) -> DataFrame:
    """Classify lines, keeping only the raw ``line`` if malformed and only ``fields`` otherwise."""
    is_malformed = is_kind(MALFORMED)
    payload_exprs = {
        "line": F.when(is_malformed, F.col("line")),
        "fields": F.when(~is_malformed, F.col("fields")),
    }
    return records.classify_lines(lines).withColumns(payload_exprs)


def route_lines(classified: DataFrame) -> dict[str, DataFrame]:
    """Return the rows for each target table, keyed by record kind. All retain ``file_name``."""
    return {
        LISTING: records.extract_records(classified, LISTING, keep=["file_name"]),
        REVIEW: records.extract_records(classified, REVIEW, keep=["file_name"]),
        MALFORMED: classified.filter(is_kind(MALFORMED)).select("line", "file_name"),
    }


def line_counts(classified: DataFrame) -> DataFrame:
    """Return ``total_lines`` and the line count for each record kind, per file."""
    kind_counts = [
        F.count_if(is_kind(kind)).alias(f"{kind}_lines") for kind in records.KINDS
    ]
    return classified.groupBy("file_name").agg(
        F.count("*").alias("total_lines"), *kind_counts
    )


def run_ingest_mixed(
    spark: SparkSession, export_paths: Paths, output: str, *, replace: bool = False
) -> DataFrame:
    """Split mixed exports into the tables ``apps``, ``app_reviews`` and ``quarantine``.

    Fields keep their raw values, so ``output`` can serve as a data directory for the analyses.
    Returns per-file line counts, which are written last as the ``line_counts`` table.

    Input files are listed once, so the counts match the tables even if new files arrive mid-run.
    Reviews make up most of the data and are written directly. A second scan materializes all lines
    without the review fields, and the small tables and line counts are derived from that result.
    """
    validate_output_path(spark, output, export_paths, replace=replace)
    classified = split_lines(read_lines(spark, export_paths))
    pruned_lines = materialize(
        classified.withColumn("fields", F.when(is_kind(LISTING), F.col("fields")))
    )
    tables = route_lines(pruned_lines) | {REVIEW: route_lines(classified)[REVIEW]}
    with publishing(spark, output, replace) as folder:
        for kind, df in tables.items():
            df.write.parquet(get_table_path(folder, TABLE_NAMES[kind]))
        counts = line_counts(pruned_lines)
        counts.write.parquet(get_table_path(folder, "line_counts"))
    release(pruned_lines)
    return spark.read.schema(counts.schema).parquet(
        get_table_path(output, "line_counts")
    )


def with_rejection_reason(lines: DataFrame) -> DataFrame:
    """Add the ``reason`` each raw line would be skipped or parsed incorrectly (null if valid)."""
    is_paid = is_kind(LISTING) & (trimmed(field(LISTING, "type")) == PAID)
    numeric_fields = F.struct(
        F.when(is_paid, field(LISTING, "price")).alias("price"),
        F.when(is_kind(REVIEW), field(REVIEW, "sentiment_polarity")).alias("polarity"),
    )
    price = F.col("numbers.price")
    polarity = F.col("numbers.polarity")
    reason = (
        F.when(has_malformed_quotes("fields"), "bad_quoting")
        .when(is_kind(MALFORMED), "field_count")
        .when(price.isNotNull() & parse_price(price).isNull(), "bad_price")
        .when(
            (trimmed(polarity) != MISSING_VALUE) & parse_polarity(polarity).isNull(),
            "bad_polarity",
        )
    )
    parsed = records.classify_lines(lines).withColumn(
        "numbers", evaluate_once(numeric_fields)
    )
    return parsed.select(*lines.columns, evaluate_once(reason).alias("reason"))


def run_quarantine(
    spark: SparkSession,
    export_paths: Paths,
    output: str,
    *,
    strict: bool = False,
    replace: bool = False,
) -> DataFrame:
    """Write and return invalid lines with their file name, line number and rejection reason.

    With ``strict``, raise :class:`RejectedLinesError` after writing if any lines were rejected.
    """
    validate_output_path(spark, output, export_paths, replace=replace)
    lines_with_reason = with_rejection_reason(
        read_lines_with_position(spark, export_paths)
    )
    rejected = add_line_numbers(lines_with_reason, F.col("reason").isNotNull())
    table = write_table(
        rejected.select("file_name", "line_no", "reason", "line"), output, replace
    )
    if strict and (count := table.count()):
        raise RejectedLinesError(
            f"{count} lines were rejected; they are listed in {output}"
        )
    return table


def query_ingest_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all listings from the raw lines into a table with a typed price, and return it."""
    return run_ingest_apps(
        spark, get_table_path(data_dir, "store_lines"), new_scratch_path(spark, "apps")
    )


def query_ingest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all reviews from the raw lines into a table with a typed polarity, and return it."""
    export_path = get_table_path(data_dir, "store_lines")
    return run_ingest_reviews(spark, export_path, new_scratch_path(spark, "reviews"))


def query_ingest_mixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw lines into tables, and return per-file line counts."""
    export_path = get_table_path(data_dir, "store_lines")
    return run_ingest_mixed(spark, export_path, new_scratch_path(spark, "tables"))


def query_quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw line a job would skip or parse incorrectly, with its location and reason."""
    export_path = get_table_path(data_dir, "store_lines")
    return run_quarantine(spark, export_path, new_scratch_path(spark, "quarantine"))

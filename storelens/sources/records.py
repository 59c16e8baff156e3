"""Parse raw lines into listings and reviews.

File names do not indicate the record type. Each line is classified independently by its field
count, so the result does not depend on how lines are split across files. All functions support
both streaming and batch DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.columns import evaluate_once, reusable
from storelens.functions.csv_fields import (
    has_malformed_quotes,
    may_have_fields,
    split_fields,
    unquoted,
)
from storelens.functions.text import trimmed
from storelens.sources.schemas import (
    LISTING_COLUMNS,
    LISTING_HEADER,
    REVIEW_COLUMNS,
    REVIEW_HEADER,
)

BLANK, HEADER, LISTING, REVIEW, MALFORMED = KINDS = (
    "blank",
    "header",
    "listing",
    "review",
    "malformed",
)
RECORD_COLUMNS = {LISTING: LISTING_COLUMNS, REVIEW: REVIEW_COLUMNS}


@dataclass(frozen=True)
class Dialect:
    """Parsing options for raw lines.

    Attributes:
        cut_trailing_commas: Drop trailing empty fields before counting a line's fields.
        header_by_first_field: Treat any line whose first field is ``App`` as a header, rather than
            only the two exact header lines. This also drops any app named ``App``.
        fail_on_malformed: Fail the job on a malformed line instead of skipping it.
    """

    cut_trailing_commas: bool = False
    header_by_first_field: bool = False
    fail_on_malformed: bool = False


STANDARD_DIALECT = Dialect()
STRICT_DIALECT = Dialect(cut_trailing_commas=True, header_by_first_field=True)


@reusable
def _build_kind_column(dialect: Dialect) -> Column:
    line = F.col("line")
    field_count = F.array_size("fields")
    if dialect.header_by_first_field:
        is_header = field(LISTING, "app") == "App"
    else:
        is_header = line.isin(LISTING_HEADER, REVIEW_HEADER)
    on_malformed = F.lit(MALFORMED)
    if dialect.fail_on_malformed:
        on_malformed = F.raise_error(
            F.format_string("malformed line in %s: %s", "file_name", line)
        )
    return (
        F.when(has_malformed_quotes("fields"), on_malformed)
        .when(is_header, HEADER)
        .when(field_count == len(LISTING_COLUMNS), LISTING)
        .when(field_count == len(REVIEW_COLUMNS), REVIEW)
        .when(trimmed(line) == "", BLANK)
        .otherwise(on_malformed)
    )


def classify_lines(lines: DataFrame, dialect: Dialect = STANDARD_DIALECT) -> DataFrame:
    """Add each line's raw ``fields`` and its ``kind``, which is one of ``KINDS``."""
    content = (
        F.expr("TRIM(TRAILING ',' FROM line)")
        if dialect.cut_trailing_commas
        else "line"
    )
    split_df = lines.withColumn("fields", evaluate_once(split_fields(content)))
    return split_df.withColumn("kind", _build_kind_column(dialect))


def is_kind(*kinds: str) -> Column:
    """Return a predicate that matches classified lines of any of the given kinds."""
    return F.col("kind").isin(*kinds)


@reusable
def field(kind: str, name: str) -> Column:
    """Return the unquoted value of the named field for a classified line of the given kind."""
    return unquoted(F.get("fields", RECORD_COLUMNS[kind].index(name)))


def extract_records(
    classified_df: DataFrame, kind: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Filter classified lines to one kind and select its columns, followed by those in ``keep``."""
    columns = [field(kind, name).alias(name) for name in RECORD_COLUMNS[kind]]
    return classified_df.filter(is_kind(kind)).select(*columns, *keep)


def parse_listings(lines: DataFrame, dialect: Dialect = STANDARD_DIALECT) -> DataFrame:
    """Parse listings from raw lines into 13 string columns."""
    if not dialect.fail_on_malformed:
        lines = lines.filter(may_have_fields("line", len(LISTING_COLUMNS)))
    return extract_records(classify_lines(lines, dialect), LISTING)


def parse_reviews(lines: DataFrame, dialect: Dialect = STANDARD_DIALECT) -> DataFrame:
    """Parse reviews from raw lines into 5 string columns."""
    return extract_records(classify_lines(lines, dialect), REVIEW)


def parse_mixed_records(
    lines: DataFrame, dialect: Dialect = STANDARD_DIALECT
) -> DataFrame:
    """Parse listings and reviews into one DataFrame, for jobs that need both from a single scan.

    Each row has ``kind``, ``app`` and the remaining columns of both kinds. Columns that belong to
    the other kind are null.
    """
    kind_specific_cols = [
        F.when(is_kind(kind), field(kind, name)).alias(name)
        for kind, names in RECORD_COLUMNS.items()
        for name in names
        if name != "app"
    ]
    records_df = classify_lines(lines, dialect).filter(is_kind(LISTING, REVIEW))
    return records_df.select(
        "kind", field(LISTING, "app").alias("app"), *kind_specific_cols
    )

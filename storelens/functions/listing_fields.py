"""Parsers that convert a listing's string fields to typed columns. Invalid values become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from storelens.functions.columns import ColumnOrName
from storelens.functions.numbers import to_count, to_decimal, to_double
from storelens.functions.text import empty_if_null, trimmed

MONTHS = (
    "January February March April May June July August September October November December"
).split()

_DATE_PATTERN = rf"\A({'|'.join(MONTHS)}) ([0-9]{{1,2}}), ((?!0000)[0-9]{{4}})\z"
_SIZE_PATTERN = r"\A[0-9]+(?:\.[0-9]+)?[kM]\z"


def parse_stars(text: ColumnOrName = "rating") -> Column:
    """Parse a star rating between 1 and 5."""
    stars = to_double(text)
    return F.when(stars.between(1, 5), stars)


def parse_installs(
    text: ColumnOrName = "installs", max_digits: int | None = None
) -> Column:
    """Parse the lower bound of an install count such as ``10,000+``."""
    return to_count(F.translate(text, ",+", ""), max_digits)


def parse_size(text: ColumnOrName = "size") -> Column:
    """Parse a size such as ``640k`` or ``8.7M`` into bytes, rounded half-up."""
    size_str = trimmed(text)
    scientific_str = F.replace(
        F.replace(size_str, F.lit("k"), F.lit("e3")), F.lit("M"), F.lit("e6")
    )
    return F.when(
        size_str.rlike(_SIZE_PATTERN),
        to_decimal(scientific_str, "decimal(19,0)").try_cast("bigint"),
    )


def parse_date(text: ColumnOrName = "last_updated") -> Column:
    """Parse a valid calendar date formatted like ``March 9, 2024``."""
    date_str = trimmed(text)
    month, day, year = (
        F.regexp_extract(date_str, _DATE_PATTERN, group) for group in (1, 2, 3)
    )
    month_number = F.array_position(F.lit(MONTHS), month).cast("string")
    return F.when(
        date_str.rlike(_DATE_PATTERN),
        F.concat_ws("-", year, month_number, day).try_cast("date"),
    )


def parse_genres(text: ColumnOrName = "genres") -> Column:
    """Split on semicolons into distinct, non-empty genres, in order of first appearance."""
    genres = F.transform(F.split(empty_if_null(text), ";"), trimmed)
    return F.array_distinct(F.array_remove(genres, ""))

"""Normalization and tokenization of names and review text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from storelens.functions.columns import ColumnOrName, as_column, reusable

# Exports pad values with spaces, tabs and other control characters (all code points below "!").
PADDING_PATTERN = r"[\x00-\x20]"

# Placeholder used in the exports for a missing review text, label or score.
MISSING_VALUE = "nan"

# A word is a sequence of Unicode letters. Digits and apostrophes act as separators.
WORD_PATTERN = r"\p{L}+"


def is_padded(text: ColumnOrName) -> Column:
    """Check whether the text has leading or trailing padding."""
    text = as_column(text)
    return ((text < "!") | (text.substr(-1, 1) < "!")) & (text != "")


@reusable
def trimmed(text: ColumnOrName) -> Column:
    """Strip leading and trailing padding, preserving nulls."""
    trim_pattern = rf"\A{PADDING_PATTERN}++|(?<!{PADDING_PATTERN}){PADDING_PATTERN}++\z"
    stripped = F.regexp_replace(text, trim_pattern, "")
    return F.when(is_padded(text), stripped).otherwise(as_column(text))


def empty_if_null(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


@reusable
def clean_key(text: ColumnOrName, trim: bool = True) -> Column:
    """Normalize a name, category or type for comparison: trimmed by default and never null."""
    return empty_if_null(trimmed(text) if trim else text)


@reusable
def review_text(text: ColumnOrName = "translated_review") -> Column:
    """Return the trimmed review text, or null if it is empty or missing."""
    return F.nullif(null_if_empty(trimmed(text)), F.lit(MISSING_VALUE))


def words(text: ColumnOrName, pattern: str = WORD_PATTERN) -> Column:
    """Tokenize text into words, in order, then lowercase each. Null yields an empty array."""
    # The dotted capital I would otherwise lowercase to a letter plus a combining mark.
    normalized = F.replace(empty_if_null(text), F.lit("İ"), F.lit("i"))
    return F.transform(F.regexp_extract_all(normalized, F.lit(pattern), 0), F.lower)


@reusable
def review_terms(text: ColumnOrName = "translated_review") -> Column:
    """Return the distinct words of a review. ``MISSING_VALUE`` yields an empty array."""
    return F.array_distinct(words(F.nullif(text, F.lit(MISSING_VALUE))))


def has_terms(text: ColumnOrName = "translated_review") -> Column:
    """Check whether :func:`review_terms` would be non-empty, without tokenizing the text."""
    return empty_if_null(text).rlike(WORD_PATTERN) & (
        empty_if_null(text) != MISSING_VALUE
    )


def fingerprint(text: ColumnOrName) -> Column:
    """Return the SHA-256 hash of the text, to shuffle instead of it when only equality matters."""
    return F.unhex(F.sha2(text, 256))

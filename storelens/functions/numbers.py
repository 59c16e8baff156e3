"""Numeric parsing and exact arithmetic for prices and review scores.

Sums use decimals, so results never depend on how the input is split into files or partitions.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from storelens.functions.columns import ColumnOrName, as_column, reusable
from storelens.functions.text import PADDING_PATTERN

DECIMAL_18_2 = "decimal(18,2)"
POLARITY_TYPE = "decimal(28,20)"
POLARITY_SUM_TYPE = "decimal(38,20)"

_MANTISSA = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_EXPONENT = r"[eE][+-]?[0-9]++"

# Smaller magnitudes round to zero in every decimal type.
_ZERO_THRESHOLD = 1e-40


def _matches_padded(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{PADDING_PATTERN}*+{pattern}{PADDING_PATTERN}*+\z")


def to_decimal(text: ColumnOrName, decimal_type: str) -> Column:
    """Parse a decimal, ignoring padding and rounding half-up. Null if invalid or out of range.

    The regex is checked first because a failed cast throws an exception per row, and because the
    cast would accept non-ASCII digits and hang on an exponent such as ``1e-999999999``.
    """
    text = as_column(text)
    value = text.try_cast(decimal_type)
    is_near_zero = F.abs(text.try_cast("double")) < _ZERO_THRESHOLD
    scientific_value = F.when(is_near_zero, F.lit(0).cast(decimal_type)).otherwise(
        value
    )
    return F.when(_matches_padded(text, _MANTISSA), value).when(
        _matches_padded(text, _MANTISSA + _EXPONENT), scientific_value
    )


def to_double(text: ColumnOrName) -> Column:
    """Parse a double, ignoring padding. ``NaN`` and other non-numeric strings become null."""
    text = as_column(text)
    return F.when(
        _matches_padded(text, f"{_MANTISSA}(?:{_EXPONENT})?"), text.try_cast("double")
    )


def to_count(text: ColumnOrName, max_digits: int | None = None) -> Column:
    """Parse a string of ASCII digits as a bigint. Null if invalid or too large."""
    text = as_column(text)
    return F.when(
        text.rlike(rf"\A[0-9]{{1,{max_digits or ''}}}\z"), text.try_cast("bigint")
    )


@reusable
def parse_price(text: ColumnOrName = "price") -> Column:
    """Parse a price such as ``$4.99`` to two decimal places. Null if invalid."""
    return to_decimal(F.replace(text, F.lit("$"), F.lit("")), DECIMAL_18_2)


@reusable
def parse_polarity(text: ColumnOrName = "sentiment_polarity") -> Column:
    """Parse a review's polarity score, or null if it has none. Scored reviews count as valid."""
    return to_decimal(text, POLARITY_TYPE)


@reusable
def rounded_mean(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Round the exact mean to two decimal places, ties away from zero. Null if the count is zero.

    Decimal division already rounds, and double rounding can give the wrong result near a tie.
    Subtracting the remainder first makes the quotient exact, truncated to three decimal places.
    """
    total = as_column(total)
    count = F.nullifzero(count)
    divisible_total = total - total % (count * F.lit(Decimal("0.001")))
    return F.round(divisible_total / count, 2).cast(DECIMAL_18_2)


@reusable
def rounded_mean_or_zero(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Return :func:`rounded_mean`, defaulting to 0.00 when there are no values."""
    return F.coalesce(rounded_mean(total, count), F.lit(0).cast(DECIMAL_18_2))


@reusable
def total_for_mean(mean: Decimal, count: ColumnOrName) -> Column:
    """Return the polarity sum of ``count`` reviews that average exactly ``mean``.

    Comparing a total against it checks the unrounded mean without division. The cast prevents Spark
    from rounding the total during type coercion.
    """
    return (F.lit(mean) * as_column(count)).cast(POLARITY_SUM_TYPE)

"""Splitting and quoting of single-line CSV records.

A field that starts with a quote extends to its closing quote, with inner quotes escaped by doubling.
Other quotes and backslashes are literal. Spark's CSV reader silently repairs malformed quotes and
takes one schema per read, so these expressions are needed to classify the lines of a mixed export.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from storelens.functions.columns import ColumnOrName, as_column, reusable

# Possessive quantifiers keep matching linear and prevent stack overflows on any input.
_QUOTED = r'"(?:[^"]++|"")*+"(?=,)'
_UNQUOTED = r'[^",][^,]*+'

# Sentinel for a quoted field that is not closed properly. A valid field is never a lone quote.
_MALFORMED_QUOTE = '"'

_NEXT_FIELD = rf"(?s)\G({_QUOTED}|{_UNQUOTED}|{_MALFORMED_QUOTE}|)(?:,|.++)"


@reusable
def split_fields(line: ColumnOrName) -> Column:
    """Split a line into fields, preserving quotes. Invalid if :func:`has_malformed_quotes`."""
    line = as_column(line)
    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_NEXT_FIELD), 1)
    return F.when(line.contains('"'), fields).otherwise(F.split(line, ","))


def has_malformed_quotes(fields: ColumnOrName) -> Column:
    """Check whether any quoted field lacks a closing quote right before a comma or end of line."""
    return F.array_contains(fields, _MALFORMED_QUOTE)


def may_have_fields(line: ColumnOrName, num_fields: int) -> Column:
    """Check whether a line has enough commas for ``num_fields``. Much cheaper than splitting it."""
    return F.substring_index(line, ",", num_fields - 1) != as_column(line)


def unquoted(field: ColumnOrName) -> Column:
    """Unquote and unescape a field returned by :func:`split_fields`."""
    field = as_column(field)
    inner_text = field.substr(F.lit(2), F.length(field) - 2)
    unescaped = F.replace(inner_text, F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def quoted(value: ColumnOrName, special_chars: str = ',"') -> Column:
    """Format a value as a CSV field, quoting it only if it contains any of ``special_chars``."""
    value = as_column(value)
    quoted_field = F.concat(
        F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"')
    )
    return F.when(value.rlike(f"[{special_chars}]"), quoted_field).otherwise(value)

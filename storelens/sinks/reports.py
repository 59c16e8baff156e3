"""Text reports: headerless UTF-8 files of ``key<TAB>values`` lines, sorted by key."""

from __future__ import annotations

import dataclasses
from enum import Enum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens import filesystem
from storelens.functions.csv_fields import quoted, unquoted
from storelens.sinks.output import publishing
from storelens.workspace import materialize

# Written in place of a null value, such as an undefined mean.
NULL_PLACEHOLDER = "NaN"

# Escape sequence for a newline in a quoted key. Unambiguous because literal quotes are doubled.
_ESCAPED_NEWLINE = '"n'
_KEY_VALUE_PATTERN = r'(?s)\A("(?:[^"]++|"["n])*+"|[^\t]*+)\t(.*)\z'


class KeyStyle(Enum):
    """Quoting style for key columns."""

    PLAIN = "as they are"
    CSV = "quoted if they hold a comma or a quote"
    REVERSIBLE = "also quoted if they could not otherwise be read back"


class FileLayout(Enum):
    """How lines are partitioned into files. Each file is sorted bytewise by the formatted key."""

    SORTED_FILES = "one file per partition, without a shuffle"
    TOTAL_ORDER = "files that give one order when read by name"
    SINGLE_FILE = "one file, written by one task"


@dataclasses.dataclass(frozen=True)
class ReportFormat:
    """The columns, separator and quoting style of a report line."""

    keys: tuple[str, ...]
    values: tuple[str, ...]
    separator: str = ", "
    key_style: KeyStyle = KeyStyle.CSV

    def key(self) -> Column:
        """Return the formatted key. Multiple key columns are joined by a comma with no space."""
        return F.concat_ws(
            ",", *[self._styled(F.col(key).cast("string")) for key in self.keys]
        )

    def value(self) -> Column:
        """Return the formatted values. Decimals keep their full scale."""
        value_cols = [
            F.coalesce(F.col(name).cast("string"), F.lit(NULL_PLACEHOLDER))
            for name in self.values
        ]
        joined = F.concat_ws(self.separator, *value_cols)
        return (
            F.translate(joined, "\n", " ")
            if self.key_style is KeyStyle.REVERSIBLE
            else joined
        )

    def line(self) -> Column:
        """Return the formatted line, without a line terminator."""
        return F.concat_ws("\t", self.key(), self.value())

    def reversible(self) -> ReportFormat:
        """Return a copy of this format whose keys round-trip through :func:`read_report`."""
        return dataclasses.replace(self, key_style=KeyStyle.REVERSIBLE)

    def _styled(self, key: Column) -> Column:
        if self.key_style is KeyStyle.PLAIN:
            return key
        if self.key_style is KeyStyle.CSV:
            return quoted(key)
        return F.replace(
            quoted(key, ',"\t\n\ufeff'), F.lit("\n"), F.lit(_ESCAPED_NEWLINE)
        )


def write_report(
    df: DataFrame,
    output_path: str,
    report_format: ReportFormat,
    *,
    layout: FileLayout = FileLayout.SORTED_FILES,
    replace: bool = False,
) -> None:
    """Write one line per row. The ``_SUCCESS`` marker is created after all lines are written."""
    lines_df = df.select(
        report_format.key().alias("key"), report_format.value().alias("value")
    )
    if layout is FileLayout.TOTAL_ORDER:
        lines_df = lines_df.repartitionByRange("key")
    elif layout is FileLayout.SINGLE_FILE:
        lines_df = lines_df.repartition(1)
    text_df = lines_df.sortWithinPartitions("key").select(
        F.concat_ws("\t", "key", "value")
    )
    with publishing(df.sparkSession, output_path, replace) as directory:
        text_df.write.options(**filesystem.MARK_SUCCESS).text(directory, lineSep="\n")


def publish_report(
    df: DataFrame, output_path: str, report_format: ReportFormat, replace: bool = False
) -> DataFrame:
    """Materialize ``df``, write it as a report, and return it with the formatted ``line`` column."""
    materialized_df = materialize(df)
    write_report(materialized_df, output_path, report_format, replace=replace)
    return materialized_df.withColumn("line", report_format.line())


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a complete report with a single key column as ``report_key`` and ``report_value``.

    Keys are unquoted on read. Only ``KeyStyle.REVERSIBLE`` guarantees that every key round-trips.
    """
    if not filesystem.is_complete(spark, path):
        raise FileNotFoundError(f"{path} holds no complete report")
    key, value = (
        F.regexp_extract("value", _KEY_VALUE_PATTERN, group) for group in (1, 2)
    )
    escaped_newline_pattern = rf'\G((?:\A")?+(?:[^"]++|"")*+){_ESCAPED_NEWLINE}'
    unescaped_key = F.regexp_replace(key, escaped_newline_pattern, "$1\n")
    return spark.read.text(path, lineSep="\n").select(
        unquoted(unescaped_key).alias("report_key"), value.alias("report_value")
    )

"""Builders for small test tables and files. All names, reviews and malformed lines are synthetic."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from storelens.sources.schemas import LISTING_COLUMNS, REVIEW_COLUMNS, TABLE_SCHEMAS

PADDING = "".join(map(chr, range(0x21)))

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def _to_arrow_table(schema: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    columns = [
        column.split() for column in TABLE_SCHEMAS.get(schema, schema).split(", ")
    ]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in columns]
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is a DDL string or a known table name."""
    return spark.createDataFrame(_to_arrow_table(schema, rows))


def write_parquet_rows(path: Path, table_name: str, rows: Iterable[Mapping]) -> str:
    """Write one Parquet file with the named table's schema, filling missing columns with null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table_name, rows), path)
    return str(path)


def write_data_dir(data_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write one Parquet file per table to a data directory. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        write_parquet_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def write_lines(path: Path, lines: Iterable[str]) -> str:
    """Write a UTF-8 text file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(path)


def read_report_files(report_dir: Path) -> list[list[str]]:
    """Return the lines of each report part file, ordered by file name."""
    return [
        part.read_bytes().decode().split("\n")[:-1]
        for part in sorted(report_dir.glob("part-*"))
    ]


def read_report_lines(report_dir: Path) -> list[str]:
    """Return the lines of all report part files as a single list."""
    return [line for lines in read_report_files(report_dir) for line in lines]


def utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def listing(app: str | None, category: str | None = "TOOLS", **fields) -> dict:
    """Build a free listing rated Everyone. ``fields`` overrides the defaults."""
    defaults = [
        app,
        category,
        "4.0",
        "9",
        "1M",
        "1,000+",
        "Free",
        "0",
        "Everyone",
        "Tools",
    ]
    return (
        dict(zip(LISTING_COLUMNS, [*defaults, "May 9, 2024", "1.0", "8.0 and up"]))
        | fields
    )


def review(
    app: str | None, polarity: str | None, text: str | None = "ok", **fields
) -> dict:
    """Build a review labelled Positive. ``fields`` overrides the defaults."""
    return dict(zip(REVIEW_COLUMNS, [app, text, "Positive", polarity, "0.5"])) | fields


def make_feed_review(
    review_id: int,
    app: str,
    event_time: datetime | None,
    polarity: str = "0.5",
    **fields,
) -> dict:
    """Build a review feed record, with no ingestion delay by default."""
    timestamps = {
        "posted_at": event_time,
        "received_at": event_time or utc("2025-01-01"),
    }
    return review(app, polarity, review_id=review_id, **(timestamps | fields))


def update(
    update_id: int, app: str, crawl_time: datetime, delisted: bool = False, **fields
) -> dict:
    """Build an update record for a recrawled listing."""
    record = {"app": app} if delisted else listing(app, **fields)
    return record | {
        "update_id": update_id,
        "crawled_at": crawl_time,
        "delisted": delisted,
    }


def csv_line(record: Mapping) -> str:
    """Serialize a listing or review as one line of a CSV export."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(record.values())
    return buffer.getvalue()

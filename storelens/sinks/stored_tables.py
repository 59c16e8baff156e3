"""Parquet tables updated in numbered batches.

Each batch is a regular Spark write to its own directory, and is committed once that directory has a
``_SUCCESS`` marker. Batches are therefore atomic for readers, interrupted writes are ignored, and
replaying the last batch is idempotent. A table supports only one writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storelens import filesystem
from storelens.functions.times import to_micros
from storelens.operators.skew import lookup_join
from storelens.workspace import materialize, release

_BATCH = "batch"
_MERGED = "merged"
_SNAPSHOT = "snapshot"
_FOLDER_BATCH_ID_PATTERN = re.compile(r"-([0-9]+)-[0-9a-f]+$")
_FILE_BATCH_ID_PATTERN = r"-([0-9]+)-[0-9a-f]+/[^/]+$"


def build_date_range_filter(
    batch_df: DataFrame, column: str, margin: timedelta = timedelta(0)
) -> Column:
    """Build a filter on the batch's date range, widened by ``margin``, to enable file skipping."""
    min_date, max_date = batch_df.agg(F.min(column), F.max(column)).first()
    return (
        F.col(column).between(min_date - margin, max_date + margin)
        if min_date
        else F.lit(False)
    )


def get_timestamp_lower_bound(
    batch_df: DataFrame, column: str, margin: timedelta = timedelta(0)
) -> Column:
    """Return the batch's earliest timestamp minus ``margin``, as a literal for file skipping."""
    lower_bound_micros = batch_df.agg(
        F.unix_micros(F.min(column)) - to_micros(margin)
    ).first()[0]
    return F.timestamp_micros(F.lit(lower_bound_micros).cast("bigint"))


class _BatchFolders:
    """Base class that manages a table's numbered batch directories."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self._partition_by = list(partition_by)
        self._schema = StructType.fromDDL(schema)

    def last_batch(self) -> int:
        """Return the latest committed batch ID, or -1 if there is none."""
        return max(self._folders(_BATCH), default=-1)

    def last_folder(self) -> str | None:
        """Return the directory of the latest committed batch, if any."""
        batch_dirs = self._folders(_BATCH)
        return batch_dirs[max(batch_dirs)] if batch_dirs else None

    def next_batch(self) -> int:
        """Return the next available batch ID."""
        return self.last_batch() + 1

    def _is_repeat(self, batch_id: int) -> bool:
        """Check for a replay of the last batch. An older ID raises, as the writer is out of sync."""
        last_batch_id = self.last_batch()
        if batch_id < last_batch_id:
            raise ValueError(
                f"{self.path} is at batch {last_batch_id}, past batch {batch_id}"
            )
        return batch_id == last_batch_id

    def _complete(self, *kinds: str) -> list[str]:
        pattern = filesystem.join(
            self.path, f"{{{','.join(kinds)}}}-*", filesystem.SUCCESS_MARKER
        )
        return [
            marker.rpartition("/")[0] for marker in filesystem.glob(self.spark, pattern)
        ]

    def _folders(self, kind: str) -> dict[int, str]:
        return {
            int(_FOLDER_BATCH_ID_PATTERN.search(path)[1]): path
            for path in self._complete(kind)
        }

    def _write(
        self, kind: str, batch_id: int, rows: DataFrame
    ) -> filesystem.ManagedDirectory:
        directory = filesystem.ManagedDirectory(
            self.spark, self.path, f"{kind}-{batch_id:010d}"
        )
        typed_df = rows.select(*self._schema.names).to(self._schema)
        writer = typed_df.write.options(**filesystem.MARK_SUCCESS).partitionBy(
            self._partition_by
        )
        writer.parquet(directory.path)
        return directory

    def _read(self, paths: Iterable[str]) -> DataFrame:
        paths = list(paths)
        if paths:
            return self.spark.read.schema(self._schema).parquet(*paths)
        null_cols = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in self._schema
        ]
        return self.spark.range(1).filter(F.lit(False)).select(null_cols)


class BatchLog(_BatchFolders):
    """An append-only log of batches that is never compacted."""

    def append(self, batch_id: int, rows: DataFrame) -> None:
        """Append a batch unless it is already committed."""
        if not self._is_repeat(batch_id):
            self._write(_BATCH, batch_id, rows)


class _Segment(NamedTuple):
    """A directory containing batches ``first`` through ``last``, compacted ``tier`` times."""

    tier: int
    first: int
    last: int
    path: str

    @classmethod
    def at(cls, path: str) -> _Segment:
        """Parse a segment from its directory name."""
        kind, *numbers, _ = path.rpartition("/")[2].split("-")
        return cls(
            *map(int, numbers if kind == _MERGED else [0, *numbers, *numbers]), path
        )

    def replaces(self, first: int, last: int) -> bool:
        """Return whether this segment is a strict superset of the given batch range."""
        return (
            self.first <= first
            and last <= self.last
            and last - first < self.last - self.first
        )


class AppendTable(_BatchFolders):
    """An append-only table with tiered compaction.

    Every ``compact_every`` consecutive segments of the same tier are compacted into one segment of
    the next tier. Both the number of directories read and the number of times a row is rewritten
    therefore grow logarithmically with the batch count. Segments averaging at least
    ``large_bytes`` do not benefit from compaction and are skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        compact_every: int = 16,
        large_bytes: int = 256 * 2**20,
    ) -> None:
        if compact_every < 2:
            raise ValueError("compact_every must be at least 2")
        super().__init__(spark, path, schema)
        self._merged_schema = f"{schema}, _batch bigint"
        self._compact_every = compact_every
        self._large_bytes = large_bytes
        self._written: dict[tuple[int, int], filesystem.ManagedDirectory] = {}

    def append(self, batch_id: int, rows: DataFrame) -> None:
        """Append a batch unless it is already committed."""
        if not self._is_repeat(batch_id):
            self._remember(self._write(_BATCH, batch_id, rows))
        self._compact_if_due()

    def read(self, after: int = -1) -> DataFrame:
        """Read all batches, or only those with an ID greater than ``after``."""
        segments = [segment for segment in self._runs() if segment.last > after]
        return self._numbered(segments, after).drop("_batch")

    def _remember(self, directory: filesystem.ManagedDirectory) -> _Segment:
        segment = _Segment.at(directory.path)
        self._written[segment.first, segment.last] = directory
        return segment

    def _runs(self) -> list[_Segment]:
        """Return the fewest segments that cover every batch exactly once, in batch order."""
        segments: list[_Segment] = []
        committed = map(_Segment.at, self._complete(_BATCH, _MERGED))
        for segment in sorted(
            committed, key=lambda segment: (segment.first, -segment.last)
        ):
            if not segments or segment.first > segments[-1].last:
                segments.append(segment)
        return segments

    def _numbered(self, segments: Sequence[_Segment], after: int = -1) -> DataFrame:
        """Read the given segments, with each row's batch ID in the ``_batch`` column."""
        df = self._read([]).withColumn("_batch", F.lit(None).cast("bigint"))
        if batch_paths := [segment.path for segment in segments if not segment.tier]:
            batch_id_col = F.regexp_extract(
                "_metadata.file_path", _FILE_BATCH_ID_PATTERN, 1
            ).cast("bigint")
            df = self._read(batch_paths).withColumn("_batch", batch_id_col)
        if merged_paths := [segment.path for segment in segments if segment.tier]:
            merged_df = self.spark.read.schema(self._merged_schema).parquet(
                *merged_paths
            )
            df = df.unionByName(merged_df.filter(F.col("_batch") > after))
        return df

    def _is_due(self, segments: Sequence[_Segment]) -> bool:
        if (
            len(segments) < self._compact_every
            or len({segment.tier for segment in segments}) > 1
        ):
            return False
        total_bytes = sum(
            filesystem.size(self.spark, segment.path) for segment in segments
        )
        return total_bytes < self._large_bytes * len(segments)

    def _merge(self, segments: Sequence[_Segment]) -> _Segment:
        """Compact segments into one, keeping batch order so time filters still skip most rows."""
        name = f"{_MERGED}-{segments[0].tier + 1}-{segments[0].first:010d}-{segments[-1].last:010d}"
        directory = filesystem.ManagedDirectory(self.spark, self.path, name)
        partitioned_df = self._numbered(segments).repartitionByRange(
            "_batch", F.xxhash64(*self._schema.names)
        )
        writer = partitioned_df.sortWithinPartitions("_batch").write.options(
            **filesystem.MARK_SUCCESS
        )
        writer.parquet(directory.path)
        return self._remember(directory)

    def _compact_if_due(self) -> None:
        """Compact eligible segments. The latest batch is excluded so that replays can be detected."""
        segments = self._runs()[:-1]
        n = self._compact_every
        if not self._is_due(segments[-n:]):
            return
        # Readers may still be using these segments. Delete only those this writer compacted earlier.
        for span in [
            span
            for span in self._written
            if any(segment.replaces(*span) for segment in segments)
        ]:
            self._written.pop(span).remove()
        segments[-n:] = [self._merge(segments[-n:])]
        while self._is_due(segments[-n:]):
            segments[-n:] = [self._merge(segments[-n:])]


class UpsertTable(_BatchFolders):
    """A merge-on-read table where a batch replaces all rows for its keys. Keys must be non-null.

    A batch writes only its own keys, never the whole table. Reads resolve each key to the latest
    batch that contains it. Every ``compact_every`` batches, the current rows are compacted into a
    snapshot, which bounds the number of directories read. If ``ordered_by`` is set, the snapshot is
    range-partitioned by that column so that filters on it skip most files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_every: int = 16,
        ordered_by: str | None = None,
    ) -> None:
        super().__init__(spark, path, f"{schema}, _batch bigint, _removed boolean")
        self.columns = self._schema.names[:-2]
        self.keys = list(keys)
        self._compact_every = compact_every
        self._ordered_by = ordered_by
        self._written: list[tuple[int, filesystem.ManagedDirectory]] = []

    def read(
        self, among: DataFrame | None = None, where: Column | None = None
    ) -> DataFrame:
        """Read the current rows, optionally semi-joined to ``among``, a DataFrame of key columns.

        ``where`` is pushed down to the scan. It may reference non-key columns only if every
        replaced row was passed to its batch in ``removed``, with all of its columns.
        """
        snapshots = self._folders(_SNAPSHOT)
        snapshot_id = max(snapshots, default=-1)
        batch_dirs = {
            batch_id: path
            for batch_id, path in self._folders(_BATCH).items()
            if batch_id > snapshot_id
        }
        if snapshots:
            batch_dirs[snapshot_id] = snapshots[snapshot_id]

        def read_batches(batch_ids: Sequence[int]) -> DataFrame:
            df = self._read(batch_dirs[batch_id] for batch_id in batch_ids)
            df = df if where is None else df.filter(where)
            return (
                df
                if among is None
                else lookup_join(df, among, among.columns, "left_semi")
            )

        batch_ids = sorted(batch_dirs)
        df = read_batches(batch_ids)
        if len(batch_ids) > 1:
            latest_df = (
                read_batches(batch_ids[1:])
                .groupBy(*self.keys)
                .agg(F.max("_batch").alias("_latest"))
            )
            is_current = F.col("_latest").isNull() | (
                F.col("_latest") == F.col("_batch")
            )
            df = lookup_join(df, latest_df, self.keys, "left").filter(is_current)
        return df.filter(~F.col("_removed")).select(*self.columns)

    def written_by(self, batch_id: int) -> DataFrame:
        """Return the rows written by the given batch, excluding tombstones."""
        df = self._read([self._folders(_BATCH)[batch_id]])
        return df.filter(~F.col("_removed")).select(*self.columns)

    def replace(
        self, batch_id: int, rows: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Upsert rows by key, unless the batch is already committed.

        Existing rows for the keys in ``removed`` are deleted, even if they have no replacement.
        """
        if self._is_repeat(batch_id):
            return
        changes_df = rows.select(*self.columns, F.lit(False).alias("_removed"))
        if removed is not None and self.last_batch() >= 0:
            common_cols = [name for name in self.columns if name in removed.columns]
            tombstones_df = removed.select(*common_cols, F.lit(True).alias("_removed"))
            changes_df = tombstones_df.unionByName(changes_df, allowMissingColumns=True)
        self._store(_BATCH, batch_id, changes_df)
        self._compact_if_due(batch_id)

    def accumulate(
        self, batch_id: int, increments_df: DataFrame, *merge_aggs: Column
    ) -> None:
        """Merge increments, one row per key, into the existing rows using ``merge_aggs``."""
        if self.last_batch() < 0:
            self.replace(batch_id, increments_df)
        elif not self._is_repeat(batch_id):
            increments_df = materialize(increments_df)
            combined_df = self.read(among=increments_df.select(*self.keys)).unionByName(
                increments_df
            )
            self.replace(batch_id, combined_df.groupBy(*self.keys).agg(*merge_aggs))
            release(increments_df)

    def _store(self, kind: str, batch_id: int, rows: DataFrame) -> None:
        directory = self._write(
            kind, batch_id, rows.withColumn("_batch", F.lit(batch_id))
        )
        self._written.append((batch_id, directory))

    def _compact_if_due(self, batch_id: int) -> None:
        prev_snapshot_id = max(self._folders(_SNAPSHOT), default=-1)
        if (
            sum(
                committed_id > prev_snapshot_id
                for committed_id in self._folders(_BATCH)
            )
            < self._compact_every
        ):
            return
        snapshot_df = self.read().withColumn("_removed", F.lit(False))
        if self._ordered_by:
            snapshot_df = snapshot_df.repartitionByRange(self._ordered_by, *self.keys)
        self._store(_SNAPSHOT, batch_id, snapshot_df)
        # Readers may still be using the previous snapshot. Delete only this writer's older output.
        while self._written[0][0] < prev_snapshot_id:
            self._written.pop(0)[1].remove()

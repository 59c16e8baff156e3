"""A plain partitioned Parquet table with idempotent appends keyed by batch ID."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens import filesystem
from storelens.session import get_parallelism
from storelens.sinks.stored_tables import BatchLog


class PartitionedTable:
    """A table with one directory per partition, readable by any Parquet reader.

    Each batch is fully staged in a sibling directory before its files are moved into their
    partitions. Appends never overwrite data, and retrying a batch only completes pending moves.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition_by: Sequence[str]
    ) -> None:
        self._spark = spark
        self._schema = schema
        self._partition_by = list(partition_by)
        self.path = filesystem.to_absolute_uri(spark, path)
        parent, _, name = self.path.rpartition("/")
        staging_path = filesystem.join(parent, f"_{name}.incoming")
        self._incoming = BatchLog(spark, staging_path, schema, partition_by)

    def exists(self) -> bool:
        """Return whether the table directory exists."""
        return filesystem.exists(self._spark, self.path)

    def append(self, batch_id: int, df: DataFrame) -> bool:
        """Append a batch unless it was already written. Return whether ``df`` was evaluated."""
        if filesystem.exists(
            self._spark, filesystem.join(self.path, "_spark_metadata")
        ):
            raise ValueError(
                f"{self.path} belongs to a file sink, which would hide added files"
            )
        is_new = batch_id > self._incoming.last_batch()
        # Salt each partition across a quarter of the tasks to handle skew without a file per task.
        salt = F.pmod(
            F.xxhash64(*df.columns), max(get_parallelism(self._spark) // 4, 1)
        )
        self._incoming.append(batch_id, df.repartition(*self._partition_by, salt))
        self.settle()
        return is_new

    def settle(self) -> None:
        """Move any remaining staged files from the latest batch into the table."""
        filesystem.make_directory(self._spark, self.path)
        if batch_dir := self._incoming.last_folder():
            files = filesystem.list_data_files(self._spark, [batch_dir])
            moves = {
                file: self.path + file.split(batch_dir.rpartition("/")[2])[1]
                for file in files
            }
            filesystem.move_files(self._spark, moves)

    def read(self) -> DataFrame:
        """Read the full table, with the partition columns last."""
        return self._spark.read.schema(self._schema).parquet(self.path)

"""Catalog of current listings, maintained by upserting updates from later crawls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.text import clean_key
from storelens.incremental.batches import DEFAULT_BATCHES, split_into_batches
from storelens.sinks.stored_tables import UpsertTable
from storelens.sources.files import Paths
from storelens.sources.schemas import LISTING_COLUMNS, LISTING_UPDATES_SCHEMA
from storelens.sources.tables import read_listing_updates, read_listings, get_table_path
from storelens.workspace import new_scratch_path


class Catalog:
    """Table of current listings. Handles late, duplicate and arbitrarily batched updates.

    A delisted app keeps a tombstone row with its removal time, so that a late-arriving older crawl
    cannot restore it.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = UpsertTable(spark, path, LISTING_UPDATES_SCHEMA, ["app"])

    def is_started(self) -> bool:
        """Return whether the initial crawl has been loaded."""
        return self._table.last_batch() >= 0

    def start(self, listings: DataFrame) -> None:
        """Load the initial full crawl, including duplicates. No-op if already initialized."""
        if self.is_started():
            return
        update_defaults = {
            "update_id": F.lit(None),
            "crawled_at": F.lit(None),
            "delisted": F.lit(False),
        }
        self._table.replace(
            0, listings.withColumns({"app": clean_key("app"), **update_defaults})
        )

    def merge(self, updates: DataFrame) -> None:
        """Upsert each app's latest update, replacing its stored rows only if it is newer."""
        if not self.is_started():
            raise RuntimeError(
                "start the catalog from a full crawl before merging updates"
            )
        recency = F.struct("crawled_at", "update_id")
        latest_update = F.max_by(F.struct(*updates.drop("app").columns), recency).alias(
            "newest"
        )
        updates_by_app = updates.groupBy(clean_key("app").alias("app"))
        latest_df = updates_by_app.agg(latest_update).select("app", "newest.*")
        existing_df = (
            self._table.read(among=latest_df.select("app"))
            .filter(F.col("update_id").isNotNull())
            .select(F.col("app").alias("stored_app"), recency.alias("stored_recency"))
        )
        is_stale = (F.col("app") == F.col("stored_app")) & (
            recency <= F.col("stored_recency")
        )
        self._table.replace(
            self._table.next_batch(), latest_df.join(existing_df, is_stale, "left_anti")
        )

    def read(self) -> DataFrame:
        """Return active listings. ``update_id`` and ``crawled_at`` are null if never updated."""
        active_df = self._table.read().filter(~F.col("delisted"))
        return active_df.select(*LISTING_COLUMNS, "update_id", "crawled_at")


def run_catalog_upsert(
    spark: SparkSession,
    listings: Paths,
    updates: Paths,
    output: str,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Initialize the catalog in ``output`` if needed, upsert the updates and return the catalog."""
    catalog = Catalog(spark, output)
    if not catalog.is_started():
        catalog.start(read_listings(spark, listings))
    for batch_df in split_into_batches(
        read_listing_updates(spark, updates), "update_id", batches
    ):
        catalog.merge(batch_df)
    return catalog.read()


def query_app_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current listings after upserting all crawl updates."""
    listings_path = get_table_path(data_dir, "apps")
    updates_path = get_table_path(data_dir, "app_updates")
    return run_catalog_upsert(
        spark, listings_path, updates_path, new_scratch_path(spark, "catalog")
    )

"""SCD Type 2 history of each app's category, type, price and content rating."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens import filesystem
from storelens.functions.numbers import DECIMAL_18_2, parse_price
from storelens.functions.text import clean_key, empty_if_null
from storelens.incremental.batches import DEFAULT_BATCHES, split_into_batches
from storelens.operators.skew import lookup_join
from storelens.operators.timeline import build_validity_intervals
from storelens.sinks.stored_tables import (
    AppendTable,
    UpsertTable,
    get_timestamp_lower_bound,
)
from storelens.sources.files import Paths
from storelens.sources.tables import read_listing_updates, get_table_path
from storelens.workspace import materialize, release, new_scratch_path

TRACKED_COLUMNS = ("category", "type", "price", "content_rating")

_STATE_SCHEMA = f"delisted boolean, category string, type string, price {DECIMAL_18_2}, content_rating string"
_OBSERVATIONS_SCHEMA = (
    f"app string, crawled_at timestamp, update_id bigint, {_STATE_SCHEMA}"
)
_VERSIONS_SCHEMA = (
    f"app string, valid_from timestamp, valid_to timestamp, {_STATE_SCHEMA}"
)


def normalize_observations(updates: DataFrame) -> DataFrame:
    """Normalize the app name and tracked columns for comparison."""
    normalized_keys = {name: clean_key(name) for name in ("app", "category", "type")}
    return updates.withColumns(
        {
            **normalized_keys,
            "price": parse_price(),
            "content_rating": empty_if_null("content_rating"),
        }
    )


def build_listing_versions(observations: DataFrame) -> DataFrame:
    """Build one row per interval in which an app kept the same tracked values or stayed delisted.

    ``valid_to`` is null for the current version. Observations with the same app and timestamp are
    deduplicated by keeping the highest ``update_id``.
    """
    latest_state = F.max_by(F.struct("delisted", *TRACKED_COLUMNS), "update_id").alias(
        "state"
    )
    states_df = observations.groupBy("app", "crawled_at").agg(latest_state)
    return (
        build_validity_intervals(states_df, "app", "crawled_at", "state")
        .select("*", "state.*")
        .drop("state")
    )


class ListingHistory:
    """History table and observation log. Handles late, duplicate and arbitrarily batched updates.

    Observations with no changes are also retained, since a late-arriving earlier observation can
    turn one of them into the start of a new version.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._visits = AppendTable(
            spark, filesystem.join(path, "visits"), _OBSERVATIONS_SCHEMA
        )
        versions_path = filesystem.join(path, "versions")
        keys = ["app", "valid_from"]
        self._versions = UpsertTable(
            spark, versions_path, _VERSIONS_SCHEMA, keys, ordered_by="valid_to"
        )

    def merge(self, updates: DataFrame) -> None:
        """Append observations and rebuild each app's versions from its earliest new observation.

        Observations appended by an interrupted merge are also treated as new. Scans skip earlier
        versions and observations, regardless of the length of an app's history.
        """
        batch_id = self._visits.next_batch()
        last_merged_id = self._versions.last_batch()
        self._visits.append(batch_id, normalize_observations(updates))
        if last_merged_id < 0:
            self._versions.replace(
                batch_id, build_listing_versions(self._visits.read())
            )
            return
        min_crawled_at = F.min("crawled_at").alias("since")
        affected_apps = materialize(
            self._visits.read(after=last_merged_id).groupBy("app").agg(min_crawled_at)
        )
        self._redo_periods(batch_id, affected_apps)
        release(affected_apps)

    def _redo_periods(self, batch_id: int, affected_apps: DataFrame) -> None:
        since = F.col("since")
        valid_from = F.col("valid_from")
        valid_to = F.col("valid_to")
        lower_bound = get_timestamp_lower_bound(affected_apps, "since")
        candidates_df = self._versions.read(
            affected_apps.select("app"), valid_to.isNull() | (valid_to >= lower_bound)
        )
        existing_df = lookup_join(candidates_df, affected_apps, ["app"])
        stale_df = existing_df.filter(valid_to.isNull() | (valid_to >= since))
        # Seed the rebuild with the version in effect at `since` instead of all prior observations.
        observation_columns = {"crawled_at": valid_from, "update_id": F.lit(0)}
        seed_df = stale_df.filter(valid_from < since).withColumns(observation_columns)
        observations_df = self._visits.read().filter(F.col("crawled_at") >= lower_bound)
        recent_df = lookup_join(observations_df, affected_apps, ["app"]).filter(
            F.col("crawled_at") >= since
        )
        versions_df = build_listing_versions(
            recent_df.unionByName(seed_df, allowMissingColumns=True)
        )
        self._versions.replace(batch_id, versions_df, removed=stale_df)

    def read(self) -> DataFrame:
        """Return the listing versions, excluding delisted intervals."""
        return self._versions.read().filter(~F.col("delisted")).drop("delisted")


def run_listing_history(
    spark: SparkSession, updates: Paths, output: str, *, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Merge the updates into the history table in ``output`` and return the history."""
    history = ListingHistory(spark, output)
    for batch_df in split_into_batches(
        read_listing_updates(spark, updates), "update_id", batches
    ):
        history.merge(batch_df)
    return history.read()


def query_listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each app's listing with its validity interval."""
    updates_path = get_table_path(data_dir, "app_updates")
    return run_listing_history(spark, updates_path, new_scratch_path(spark, "history"))

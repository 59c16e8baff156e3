"""Review metrics for the 24 hours after each listing update, computed from two streaming feeds.

A stream-stream join would pair every update with every subsequent review and send all reviews of a
high-volume app to one task. Instead, both feeds are unioned into one event timeline per app, and
the totals are computed with running sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from storelens import filesystem
from storelens.functions.text import clean_key
from storelens.functions.times import DAY, to_micros, utc_date
from storelens.operators import sentiment
from storelens.operators.sentiment import METRICS_SCHEMA, TOTALS_SCHEMA
from storelens.operators.skew import lookup_join
from storelens.sinks.stored_tables import (
    AppendTable,
    UpsertTable,
    build_date_range_filter,
)
from storelens.sources.schemas import LISTING_UPDATES_SCHEMA
from storelens.sources.tables import get_table_path
from storelens.streaming.feed import stream_dated_reviews
from storelens.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    for_each_batch,
    stream_table,
)
from storelens.workspace import new_scratch_path

_TOTAL_COLUMNS = ("valid_reviews", "total_polarity")

# Rows with an update_id are listing updates; the rest hold review totals per app and timestamp.
_EVENTS_SCHEMA = (
    f"app string, day date, at timestamp, update_id bigint, {TOTALS_SCHEMA}"
)


def _aggregate_next_24_hours(updates: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return review totals for the 24 hours starting at each update (``app``, ``day``, ``at``).

    Each interval is split at midnight into the rest of the update's day and the next day up to, but
    excluding, the same time. A window partition therefore holds only the distinct timestamps of one
    app and day.
    """
    time_of_day = F.pmod(F.unix_micros("at"), F.lit(to_micros(DAY))).alias("clock")
    next_day = F.date_add("day", 1).alias("day")
    interval_starts = updates.select(
        "app", "day", time_of_day, F.col("at").alias("opens")
    )
    interval_ends = updates.select(
        "app", next_day, time_of_day, F.col("at").alias("closes")
    )
    boundary_aggs = [
        F.max(boundary_col).alias(boundary_col) for boundary_col in ("opens", "closes")
    ]
    timeline = (
        reviews.select("app", "day", time_of_day, *_TOTAL_COLUMNS)
        .unionByName(interval_starts, allowMissingColumns=True)
        .unionByName(interval_ends, allowMissingColumns=True)
        .groupBy("app", "day", "clock")
        .agg(*sentiment.polarity_merge_aggs(), *boundary_aggs)
    )
    app_day_window = Window.partitionBy("app", "day")
    at_or_after_window = app_day_window.orderBy(F.desc("clock")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    before_window = app_day_window.orderBy("clock").rowsBetween(
        Window.unboundedPreceding, -1
    )

    def sum_at_boundary(boundary_col: str, window: WindowSpec) -> Column:
        running_sums = [F.sum(name).over(window).alias(name) for name in _TOTAL_COLUMNS]
        return F.struct(F.col(boundary_col).alias("at"), *running_sums).alias(
            boundary_col
        )

    return (
        timeline.select(
            "app",
            sum_at_boundary("opens", at_or_after_window),
            sum_at_boundary("closes", before_window),
        )
        .select("app", F.inline(F.array("opens", "closes")))
        .filter(F.col("at").isNotNull() & F.col("valid_reviews").isNotNull())
        .groupBy("app", "at")
        .agg(*sentiment.polarity_merge_aggs())
    )


def _expand_days_by_offsets(app_days: DataFrame, *offsets: int) -> DataFrame:
    days = F.explode(F.array(*[F.date_add("day", offset) for offset in offsets])).alias(
        "day"
    )
    return app_days.select("app", days).distinct()


def _compute_affected_receptions(events: DataFrame, new_events: DataFrame) -> DataFrame:
    """Recompute the metrics of every update that ``new_events`` could affect."""
    is_update = F.col("update_id").isNotNull()
    join_keys = ["app", "day"]
    candidates = events.filter(build_date_range_filter(new_events, "day", margin=DAY))
    updates = lookup_join(
        candidates.filter(is_update),
        _expand_days_by_offsets(new_events, -1, 0),
        join_keys,
        "left_semi",
    )
    reviews = lookup_join(
        candidates.filter(~is_update),
        _expand_days_by_offsets(updates, 0, 1),
        join_keys,
        "left_semi",
    )
    update_totals = lookup_join(
        updates.drop(*_TOTAL_COLUMNS),
        _aggregate_next_24_hours(updates, reviews),
        ["app", "at"],
    )
    return update_totals.select(
        "*", F.col("at").alias("crawled_at"), sentiment.avg_polarity()
    )


def get_reception_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the table maintained by :func:`run_update_reception`."""
    schema = f"update_id bigint, app string, crawled_at timestamp, {METRICS_SCHEMA}"
    return UpsertTable(
        spark, filesystem.join(output, "reception"), schema, ["update_id"]
    )


def run_update_reception(
    spark: SparkSession,
    updates: str,
    feed: str,
    output: str,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain and return the review count and mean polarity for the 24 hours after each update.

    Delistings and updates with no reviews in that interval are omitted. Either feed may lag behind
    the other.
    """
    events_table = AppendTable(spark, filesystem.join(output, "events"), _EVENTS_SCHEMA)
    reception_table = get_reception_table(spark, output)

    def write_batch(new_events: DataFrame, batch_id: int) -> None:
        by_timestamp = new_events.groupBy(
            "app", utc_date("at").alias("day"), "at", "update_id"
        )
        events_table.append(batch_id, by_timestamp.agg(*sentiment.polarity_aggs()))
        affected_metrics = _compute_affected_receptions(
            events_table.read(), events_table.read(after=batch_id - 1)
        )
        reception_table.replace(batch_id, affected_metrics)

    listing_updates = (
        stream_table(spark, updates, LISTING_UPDATES_SCHEMA, pace)
        .filter(~F.col("delisted"))
        .select(
            "update_id", clean_key("app").alias("app"), F.col("crawled_at").alias("at")
        )
        .dropDuplicates(["update_id"])
    )
    reviews = stream_dated_reviews(spark, feed, pace).withColumnRenamed(
        "posted_at", "at"
    )
    for_each_batch(
        listing_updates.unionByName(reviews, allowMissingColumns=True),
        write_batch,
        output,
        pace,
    )
    return reception_table.read()


def query_stream_reviews_after_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both feeds and return review metrics for the 24 hours after each listing update."""
    updates = get_table_path(data_dir, "app_updates")
    feed = get_table_path(data_dir, "review_feed")
    return run_update_reception(
        spark, updates, feed, new_scratch_path(spark, "reception")
    )

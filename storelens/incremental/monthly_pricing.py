"""Month-end snapshots of the category pricing report."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.functions.text import clean_key
from storelens.functions.times import utc_month
from storelens.operators import pricing
from storelens.sinks.stored_tables import UpsertTable
from storelens.sources.files import Paths
from storelens.sources.tables import read_listing_updates, read_listings, get_table_path
from storelens.workspace import new_scratch_path


def monthly_pricing_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the snapshot table, upserted by ``month_start``."""
    return UpsertTable(
        spark, path, f"month_start date, {pricing.REPORT_SCHEMA}", ["month_start"]
    )


def get_crawled_months(updates: DataFrame) -> list[date]:
    """Return the first day of each UTC month that has updates, in ascending order."""
    months_df = updates.select(utc_month("crawled_at")).distinct()
    return sorted(month for (month,) in months_df.collect())


def _explode_months(months: Sequence[date]) -> Column:
    return F.explode(F.lit(list(months)).cast("array<date>")).alias("month_start")


def _aggregate_by_validity_period(listings: DataFrame, updates: DataFrame) -> DataFrame:
    """Aggregate pricing totals by app, category and month interval ``[since, until)``.

    ``since`` is null for the initial crawl, and ``until`` is null for an open-ended interval.
    """
    app = clean_key("app").alias("app")
    month = utc_month("crawled_at")
    listing_state = F.struct("delisted", "category", "type", "price")
    month_end_state = F.max_by(
        listing_state, F.struct("crawled_at", "update_id")
    ).alias("closing")
    next_update_month = F.lead("since").over(Window.partitionBy("app").orderBy("since"))
    updated_totals_df = (
        updates.groupBy(app, month.alias("since"))
        .agg(month_end_state)
        .select("app", "since", next_update_month.alias("until"), "closing.*")
        .filter(~F.col("delisted"))
        .transform(pricing.classify_pricing)
        .groupBy("app", "category", "since", "until")
        .agg(*pricing.pricing_aggs())
    )
    initial_totals_df = (
        pricing.classify_pricing(listings)
        .groupBy(app, "category")
        .agg(*pricing.pricing_aggs())
        .join(updates.groupBy(app).agg(F.min(month).alias("until")), "app", "left")
    )
    return updated_totals_df.unionByName(initial_totals_df, allowMissingColumns=True)


def compute_monthly_pricing(
    listings: DataFrame, updates: DataFrame, months: Sequence[date]
) -> DataFrame:
    """Compute category pricing using each app's latest state as of each month end.

    Listings are pre-aggregated by validity interval, and only the aggregates are exploded across
    months, so the catalog is scanned once instead of once per month.
    """
    by_interval = _aggregate_by_validity_period(listings, updates).groupBy(
        "category", "since", "until"
    )
    month = F.col("month_start")
    since = F.col("since")
    until = F.col("until")
    totals_df = (
        by_interval.agg(*pricing.pricing_merge_aggs())
        .select("*", _explode_months(months))
        .filter(
            (since.isNull() | (since <= month)) & (until.isNull() | (month < until))
        )
        .groupBy("month_start", "category")
        .agg(*pricing.pricing_merge_aggs())
    )
    return pricing.build_pricing_report(totals_df, "month_start", "category")


def run_pricing_refresh(
    spark: SparkSession,
    listings: Paths,
    updates: Paths,
    output: str,
    *,
    month: date | None = None,
) -> DataFrame:
    """Refresh the snapshot for one month, or all months with updates, and return all snapshots.

    Existing snapshots for the refreshed months are overwritten. Other months are unchanged.
    """
    updates_df = read_listing_updates(spark, updates)
    months = [month.replace(day=1)] if month else get_crawled_months(updates_df)
    snapshots_df = compute_monthly_pricing(
        read_listings(spark, listings), updates_df, months
    )
    table = monthly_pricing_table(spark, output)
    refreshed_months_df = spark.range(1, numPartitions=1).select(
        _explode_months(months)
    )
    table.replace(table.next_batch(), snapshots_df, removed=refreshed_months_df)
    return table.read()


def query_category_pricing_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly category pricing as listings are added, repriced, recategorized or removed."""
    listings_path = get_table_path(data_dir, "apps")
    updates_path = get_table_path(data_dir, "app_updates")
    return run_pricing_refresh(
        spark, listings_path, updates_path, new_scratch_path(spark, "pricing")
    )

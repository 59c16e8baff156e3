"""Compare a new raw crawl with the loaded one to detect changes and gate publishing on drift."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens import filesystem
from storelens.functions.numbers import parse_polarity, parse_price
from storelens.functions.text import clean_key, empty_if_null
from storelens.jobs.ingest import TABLE_NAMES
from storelens.operators.skew import lookup_join
from storelens.sinks.output import validate_output_path, publishing, write_table
from storelens.sources import records
from storelens.sources.files import Paths
from storelens.sources.lines import read_lines
from storelens.sources.records import LISTING, REVIEW
from storelens.sources.schemas import LISTING_COLUMNS
from storelens.sources.tables import read_listings, read_reviews, get_table_path
from storelens.workspace import materialize, release, new_scratch_path

log = logging.getLogger(__name__)

MAX_DRIFT = 0.1

_SIDES = ("old", "new")


class CrawlRejectedError(ValueError):
    """Raised when a new crawl fails the drift audit and cannot be published."""


class ReleaseResult(NamedTuple):
    """The stored audit of a crawl, and whether the crawl was published."""

    audit: DataFrame
    published: bool


def _union_crawls(old: DataFrame, new: DataFrame) -> DataFrame:
    tagged_new = new.withColumn("side", F.lit("new"))
    return old.withColumn("side", F.lit("old")).unionByName(
        tagged_new, allowMissingColumns=True
    )


def _sign_bucket(number: Column) -> Column:
    labels = F.lit(["negative", "zero", "positive"])
    return F.coalesce(
        F.get(labels, F.signum(number).cast("int") + 1), F.lit("unreadable")
    )


def _get_audit_buckets() -> dict[str, dict[str, Column]]:
    """Return the bucket expression for each field used by the reports, keyed by record kind."""
    return {
        LISTING: {
            "category": clean_key("category"),
            "type": clean_key("type"),
            "content_rating": empty_if_null("content_rating"),
            "price": _sign_bucket(parse_price()),
        },
        REVIEW: {
            "sentiment": clean_key("sentiment"),
            "sentiment_polarity": _sign_bucket(parse_polarity()),
        },
    }


def audit_crawl_drift(
    listings: DataFrame,
    reviews: DataFrame,
    lines: DataFrame,
    max_drift: float = MAX_DRIFT,
) -> DataFrame:
    """Count ``old_rows`` and ``new_rows`` per audited ``field`` and ``bucket``, and measure drift.

    A field's ``drift`` is the total variation distance between the crawls: the fraction of rows
    that would have to change bucket for the distributions to match. If either crawl has no rows,
    ``drift`` is null and ``passed`` is false.
    """
    listing_buckets, review_buckets = (
        F.create_map(
            *[
                expr
                for name in bucket_exprs
                for expr in (F.lit(name), bucket_exprs[name])
            ]
        )
        for bucket_exprs in _get_audit_buckets().values()
    )
    baseline = listings.withColumn("kind", F.lit(LISTING)).unionByName(
        reviews.withColumn("kind", F.lit(REVIEW)), allowMissingColumns=True
    )
    field_buckets = F.explode(
        F.when(records.is_kind(LISTING), listing_buckets).otherwise(review_buckets)
    )
    counts = materialize(
        _union_crawls(baseline, records.parse_mixed_records(lines))
        .select("side", field_buckets.alias("field", "bucket"))
        .groupBy("field", "bucket")
        .agg(
            *[
                F.count_if(F.col("side") == side).alias(f"{side}_rows")
                for side in _SIDES
            ]
        )
    )
    # Use exact arithmetic until the final division, so a drift exactly at the threshold passes.
    totals = [
        F.sum(f"{side}_rows").cast("decimal(16,0)").alias(side) for side in _SIDES
    ]
    scaled_diff = F.abs(
        F.col("old_rows") * F.col("new") - F.col("new_rows") * F.col("old")
    )
    drift = F.try_divide(
        F.sum(scaled_diff).cast("double"), 2 * F.max(F.col("old") * F.col("new"))
    )
    with_totals = lookup_join(counts, counts.groupBy("field").agg(*totals), ["field"])
    drift_by_field = with_totals.groupBy("field").agg(drift.alias("drift"))
    passed = (F.col("drift") <= max_drift).eqNullSafe(True)
    return lookup_join(counts, drift_by_field, ["field"]).withColumn("passed", passed)


def get_latest_published_crawl(spark: SparkSession, output: str) -> str | None:
    """Return the data directory of the latest crawl published by :func:`release_crawl`, if any."""
    markers = filesystem.glob(
        spark, filesystem.join(output, "crawl-*", filesystem.SUCCESS_MARKER)
    )
    return markers[-1].rpartition("/")[0] if markers else None


def release_crawl(
    spark: SparkSession,
    export_paths: Paths,
    listing_paths: Paths,
    review_paths: Paths,
    output: str,
    max_drift: float = MAX_DRIFT,
) -> ReleaseResult:
    """Audit a raw crawl and, if every field passes, publish its listings and reviews.

    Each run writes its ``audit`` to a new numbered directory under ``output``. The tables are
    written there too and committed by a success marker. Publishing is therefore atomic for callers
    of :func:`get_latest_published_crawl`, and no run modifies a previously published crawl.
    """
    run_number = len(filesystem.glob(spark, filesystem.join(output, "crawl-*")))
    if latest_dir := get_latest_published_crawl(spark, output):
        run_number = max(run_number, int(latest_dir.split("-")[-2]) + 1)
    crawl_dir = filesystem.ManagedDirectory(
        spark, output, f"crawl-{run_number:06d}"
    ).path
    lines = read_lines(spark, export_paths)
    baseline_tables = read_listings(spark, listing_paths), read_reviews(
        spark, review_paths
    )
    audit = write_table(
        audit_crawl_drift(*baseline_tables, lines, max_drift),
        get_table_path(crawl_dir, "audit"),
    )
    n_passed = audit.filter("passed").select("field").distinct().count()
    if n_passed < sum(map(len, _get_audit_buckets().values())):
        return ReleaseResult(audit, published=False)
    for kind, parse in (
        (LISTING, records.parse_listings),
        (REVIEW, records.parse_reviews),
    ):
        parse(lines).write.parquet(get_table_path(crawl_dir, TABLE_NAMES[kind]))
    filesystem.mark_complete(spark, crawl_dir)
    return ReleaseResult(audit, published=True)


def run_crawl_release_gate(
    spark: SparkSession,
    export_paths: Paths,
    listing_paths: Paths,
    review_paths: Paths,
    output: str,
    *,
    max_drift: float = MAX_DRIFT,
) -> DataFrame:
    """Publish a raw crawl if it passes the drift audit, or raise :class:`CrawlRejectedError`.

    The audit is always written, and is returned if the crawl was published.
    """
    audit, published = release_crawl(
        spark, export_paths, listing_paths, review_paths, output, max_drift
    )
    if not published:
        raise CrawlRejectedError(
            f"the crawl was not published; its audit is under {output}"
        )
    log.info("the crawl is published in %s", get_latest_published_crawl(spark, output))
    return audit


def _compare_distinct_listings(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return distinct trimmed listings with an app name, flagged by presence in each crawl."""
    return (
        _union_crawls(old, new)
        .groupBy(*[clean_key(name).alias(name) for name in LISTING_COLUMNS])
        .agg(*[F.bool_or(F.col("side") == side).alias(side) for side in _SIDES])
        .filter(F.col("app") != "")
    )


def _changes(listings: DataFrame) -> DataFrame:
    """Return one row per app whose listings differ. Only changed apps get a field-level diff."""
    differs = F.col("old") != F.col("new")
    status = (
        F.when(F.col("old_listings") == 0, "added")
        .when(F.col("new_listings") == 0, "missing")
        .otherwise("changed")
    )
    listing_counts = [F.count_if(side).alias(f"{side}_listings") for side in _SIDES]
    app_diffs = (
        listings.groupBy("app")
        .agg(*listing_counts, F.bool_or(differs).alias("differs"))
        .filter("differs")
        .select("app", status.alias("status"), "old_listings", "new_listings")
    )
    field_diffs = (
        lookup_join(
            listings,
            app_diffs.filter(F.col("status") == "changed"),
            ["app"],
            "left_semi",
        )
        .select(
            "app",
            *_SIDES,
            F.posexplode(F.array(*LISTING_COLUMNS)).alias("place", "value"),
        )
        .groupBy("app", "place", "value")
        .agg(*[F.bool_or(side).alias(side) for side in _SIDES])
        .filter(differs)
        .groupBy("app")
        .agg(F.sort_array(F.collect_set("place")).alias("places"))
    )
    field_names = F.transform(
        "places", lambda index: F.get(F.lit(list(LISTING_COLUMNS)), index)
    )
    changes = app_diffs.join(field_diffs, "app", "left")
    return changes.withColumn(
        "changed_fields", F.coalesce(field_names, F.array())
    ).drop("places")


def run_crawl_change_set(
    spark: SparkSession,
    export_paths: Paths,
    listing_paths: Paths,
    output: str,
    *,
    replace: bool = False,
) -> DataFrame:
    """Write and return a raw crawl's added, missing and changed apps, with their changed fields.

    Each app's trimmed listings are compared as a set, ignoring duplicates and order. ``output``
    receives a ``changes`` table, an ``apps`` table with the new listings of added and changed
    apps, and finally a success marker.
    """
    validate_output_path(spark, output, export_paths, listing_paths, replace=replace)
    new_listings = records.parse_listings(read_lines(spark, export_paths))
    comparison = materialize(
        _compare_distinct_listings(read_listings(spark, listing_paths), new_listings)
    )
    with publishing(spark, output, replace) as folder:
        changes = write_table(_changes(comparison), get_table_path(folder, "changes"))
        updated_listings = lookup_join(
            comparison.filter("new"), changes, ["app"], "left_semi"
        )
        updated_listings.drop(*_SIDES).write.parquet(get_table_path(folder, "apps"))
        filesystem.mark_complete(spark, folder)
    release(comparison)
    return spark.read.schema(changes.schema).parquet(get_table_path(output, "changes"))


def query_crawl_release_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the raw lines against the loaded tables, and publish them if they pass."""
    inputs = (
        get_table_path(data_dir, name)
        for name in ("store_lines", "apps", "app_reviews")
    )
    return release_crawl(spark, *inputs, new_scratch_path(spark, "crawls")).audit


def query_crawl_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return apps added, missing or changed in the raw lines relative to the loaded listings."""
    inputs = (get_table_path(data_dir, name) for name in ("store_lines", "apps"))
    return run_crawl_change_set(spark, *inputs, new_scratch_path(spark, "changes"))

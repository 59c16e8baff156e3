"""Purge reviews of delisted apps from the review archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.text import clean_key
from storelens.operators.skew import lookup_join
from storelens.sinks.output import recover_interrupted_overwrite, publishing
from storelens.sources.files import Paths
from storelens.sources.tables import read_listing_updates
from storelens.streaming.feed import get_archive_table
from storelens.workspace import materialize, release


def find_delisted_apps(updates: DataFrame) -> DataFrame:
    """Return the ``name`` of each app marked as delisted in its latest crawl."""
    is_delisted = F.max_by("delisted", F.struct("crawled_at", "update_id")).alias(
        "gone"
    )
    return (
        updates.groupBy(clean_key("app").alias("name")).agg(is_delisted).filter("gone")
    )


def run_review_archive_purge(
    spark: SparkSession, archive: str, updates: Paths
) -> DataFrame:
    """Rewrite an archive without reviews of delisted apps, compacting each daily partition.

    ``archive`` is the output directory of ``review-archive``. That job must be stopped during the
    purge and can be resumed afterwards. The new files replace the old ones all at once, and an
    interrupted purge is safe to retry. The old files, including the purged reviews, remain next to
    the archive in ``_archive.replaced-<id>``; delete that directory to remove them permanently.

    Returns ``kept_reviews``, ``purged_reviews`` and ``purged_apps`` per day.
    """
    table = get_archive_table(spark, archive)
    recover_interrupted_overwrite(spark, table.path)
    if not table.exists():
        raise FileNotFoundError(f"{archive} holds no review archive")
    table.settle()
    reviews = table.read()
    delisted_apps = materialize(
        find_delisted_apps(read_listing_updates(spark, updates))
    )
    keyed_reviews = reviews.withColumn("name", clean_key("app"))

    daily_counts = lookup_join(
        keyed_reviews.groupBy("name", "posted_day").count(),
        delisted_apps,
        ["name"],
        "left",
    )
    purged_count = F.when(F.col("gone"), F.col("count")).otherwise(0)
    summary = materialize(
        daily_counts.groupBy("posted_day").agg(
            F.sum(F.col("count") - purged_count).alias("kept_reviews"),
            F.sum(purged_count).alias("purged_reviews"),
            F.count("gone").alias("purged_apps"),
        )
    )
    retained_reviews = lookup_join(
        keyed_reviews, delisted_apps, ["name"], "left_anti"
    ).select(reviews.columns)
    with publishing(spark, table.path, replace=True) as staging_dir:
        retained_reviews.hint("rebalance", "posted_day").write.partitionBy(
            "posted_day"
        ).parquet(staging_dir)
    release(delisted_apps)
    return summary

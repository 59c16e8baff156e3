"""Listing history: price changes and point-in-time joins of reviews to listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.numbers import parse_price
from storelens.functions.text import clean_key
from storelens.jobs.catalog import deduplicate_listings
from storelens.operators import pricing, sentiment
from storelens.operators.timeline import as_of_join, build_validity_intervals
from storelens.sources.tables import read_tables
from storelens.workspace import materialize

# The initial snapshot has no timestamp. Use 1900-01-01 so that it sorts before every update.
_FIRST_CRAWL_SECONDS = -2_208_988_800


def _visits(listings: DataFrame, updates: DataFrame) -> DataFrame:
    """Union the updates with each app's most-voted listing from the initial snapshot."""
    snapshot_metadata = {
        "update_id": F.lit(0),
        "crawled_at": F.timestamp_seconds(F.lit(_FIRST_CRAWL_SECONDS)),
        "delisted": F.lit(False),
    }
    snapshot = deduplicate_listings(listings).withColumns(snapshot_metadata)
    return updates.unionByName(snapshot.select(updates.columns))


def _join_listing_as_of(
    feed: DataFrame, updates: DataFrame, *extra_cols: str
) -> DataFrame:
    """Deduplicate reviews and join each to its app's latest ``listing`` as of the posting time."""
    app = clean_key("app").alias("app")
    reviews = feed.select(
        "review_id", app, F.col("posted_at").alias("at"), *extra_cols
    ).distinct()
    listing = F.struct(
        "update_id", "delisted", "current_ver", parse_price().alias("price")
    )
    crawls = updates.select(
        app, F.col("crawled_at").alias("at"), listing.alias("listing")
    )
    return as_of_join(reviews, crawls, "app", "at", "listing")


def reviews_with_listing_as_of(feed: DataFrame, updates: DataFrame) -> DataFrame:
    """Return deduplicated reviews with the app's version and price as of the posting time.

    ``status`` is ``listed`` or ``delisted`` according to the latest crawl at that time, or
    ``unknown`` if there was no crawl yet or the review has no timestamp.
    """
    is_listed = ~F.col("listing.delisted")
    return _join_listing_as_of(feed, updates).select(
        "review_id",
        "app",
        F.when(is_listed, "listed")
        .when(~is_listed, "delisted")
        .otherwise("unknown")
        .alias("status"),
        "listing.update_id",
        F.when(is_listed, F.col("listing.current_ver")).alias("current_ver"),
        F.when(is_listed, F.col("listing.price")).alias("price"),
    )


def version_reception(
    listings: DataFrame, feed: DataFrame, updates: DataFrame
) -> DataFrame:
    """Aggregate valid reviews by the app version listed at posting time, to detect bad releases.

    Until its first update, an app uses its most-voted snapshot listing with a non-null version.
    """
    listing_history = _visits(
        listings.filter(F.col("current_ver").isNotNull()), updates
    )
    reviews = _join_listing_as_of(feed, listing_history, "sentiment_polarity")
    versioned_reviews = reviews.filter(
        ~F.col("listing.delisted") & F.col("listing.current_ver").isNotNull()
    )
    first_posted_at = F.min("at").alias("first_posted_at")
    return (
        sentiment.valid_reviews(versioned_reviews)
        .groupBy("app", "listing.current_ver")
        .agg(first_posted_at, *sentiment.polarity_aggs(), sentiment.negative_reviews())
        .select("*", sentiment.avg_polarity())
        .drop("total_polarity")
    )


def price_changes(listings: DataFrame, updates: DataFrame) -> DataFrame:
    """Detect price changes between consecutive crawls of a listed app, treating free as 0.00.

    The initial price comes from the app's most-voted snapshot listing. Listings and crawls with an
    unparseable price are skipped, and relisting a delisted app does not count as a change.
    """
    price = F.when(pricing.is_paid(), parse_price()).otherwise(0)
    price_history = (
        _visits(listings.filter(price.isNotNull()), updates)
        .withColumns({"app": clean_key("app"), "price": price})
        .filter(F.col("delisted") | F.col("price").isNotNull())
        .groupBy("app", "crawled_at")
        .agg(F.max_by(F.struct("delisted", "price"), "update_id").alias("state"))
    )
    listed_intervals = materialize(
        build_validity_intervals(price_history, "app", "crawled_at", "state").filter(
            "NOT state.delisted"
        )
    )
    old_prices, new_prices = (
        listed_intervals.select(
            "app",
            F.col(time_col).alias("changed_at"),
            F.col("state.price").alias(price_col),
        )
        for time_col, price_col in (
            ("valid_to", "old_price"),
            ("valid_from", "new_price"),
        )
    )
    return old_prices.join(new_prices, ["app", "changed_at"])


def query_reviews_with_listing_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed review with its app's version and price as of the posting time."""
    return reviews_with_listing_as_of(
        *read_tables(spark, data_dir, "review_feed", "app_updates")
    )


def query_version_reception(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the reviews posted while each app version was listed, to detect bad releases."""
    return version_reception(
        *read_tables(spark, data_dir, "apps", "review_feed", "app_updates")
    )


def query_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all app price changes, which drive month-over-month changes in the pricing report."""
    return price_changes(*read_tables(spark, data_dir, "apps", "app_updates"))

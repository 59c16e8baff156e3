"""Transformations for the well-liked apps report and related analyses.

Listings and reviews are each aggregated to one row per app before the join. This prevents fan-out
from duplicate listings, and partial aggregation means a skewed app shuffles only one row per task.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.columns import ColumnOrName, as_column, evaluate_once
from storelens.functions.numbers import (
    POLARITY_SUM_TYPE,
    DECIMAL_18_2,
    parse_polarity,
    rounded_mean,
    rounded_mean_or_zero,
    total_for_mean,
)
from storelens.functions.text import MISSING_VALUE, clean_key, null_if_empty

# Schemas for the review totals and the report metrics derived from them.
TOTALS_SCHEMA = f"valid_reviews bigint, total_polarity {POLARITY_SUM_TYPE}"
METRICS_SCHEMA = f"valid_reviews bigint, avg_polarity {DECIMAL_18_2}"


@dataclass(frozen=True)
class SentimentRules:
    """Criteria for classifying an app as well liked.

    Attributes:
        content_rating: Target content rating. At least one listing must match it exactly.
        min_reviews: Minimum number of valid reviews.
        min_polarity: Minimum mean polarity of the valid reviews.
        round_before_test: Round the mean to two decimals before comparing, so 0.295 meets 0.3.
        require_label: Also treat reviews whose sentiment label is ``nan`` as invalid.
        trim_names: Trim whitespace from app names before joining.
        trim_categories: Trim whitespace from categories.
    """

    content_rating: str = "Everyone"
    min_reviews: int = 50
    min_polarity: Decimal = Decimal("0.3")
    round_before_test: bool = False
    require_label: bool = False
    trim_names: bool = True
    trim_categories: bool = True

    def app(self) -> Column:
        """Return the app name used as the join key between listings and reviews."""
        return clean_key("app", self.trim_names).alias("app")

    def suits_audience(self) -> Column:
        """Check whether a listing has the target content rating. Never null."""
        return F.col("content_rating").eqNullSafe(self.content_rating)

    def eligible_category(self) -> Column:
        """Return a listing's category if non-empty and the content rating matches, else null."""
        category = null_if_empty(clean_key("category", self.trim_categories))
        return F.when(self.suits_audience(), category)

    def polarity(self) -> Column:
        """Return a review's polarity, or null if the review is invalid."""
        if self.require_label:
            return F.when(
                ~F.col("sentiment").eqNullSafe(MISSING_VALUE), parse_polarity()
            )
        return parse_polarity()

    def enough_reviews(self, count: ColumnOrName = "valid_reviews") -> Column:
        """Check whether the valid review count is at least ``min_reviews``."""
        return as_column(count) >= self.min_reviews

    def warm_enough(
        self,
        count: ColumnOrName = "valid_reviews",
        total: ColumnOrName = "total_polarity",
    ) -> Column:
        """Check whether the mean polarity is at least ``min_polarity``."""
        if self.round_before_test:
            return rounded_mean(total, count) >= F.lit(self.min_polarity)
        return as_column(total) >= total_for_mean(self.min_polarity, count)

    def passes(
        self,
        count: ColumnOrName = "valid_reviews",
        total: ColumnOrName = "total_polarity",
    ) -> Column:
        """Check whether review totals meet both the count and polarity thresholds."""
        return self.enough_reviews(count) & self.warm_enough(count, total)


STANDARD_SENTIMENT = SentimentRules()
ROUNDED_SENTIMENT = SentimentRules(
    round_before_test=True, require_label=True, trim_categories=False
)
VERBATIM_SENTIMENT = SentimentRules(trim_names=False, trim_categories=False)


def parse_reviews(
    reviews: DataFrame, rules: SentimentRules = STANDARD_SENTIMENT
) -> DataFrame:
    """Normalize ``app`` and parse ``polarity``, keeping invalid reviews with a null polarity."""
    return reviews.withColumns({"app": rules.app(), "polarity": rules.polarity()})


def valid_reviews(
    reviews: DataFrame, rules: SentimentRules = STANDARD_SENTIMENT
) -> DataFrame:
    """Parse reviews as in :func:`parse_reviews` and filter out the invalid ones."""
    parsed = reviews.withColumn("polarity", evaluate_once(rules.polarity()))
    return parsed.filter(F.col("polarity").isNotNull()).withColumn("app", rules.app())


def polarity_aggs() -> list[Column]:
    """Return the count and sum aggregates needed for the mean polarity of parsed reviews."""
    return [
        F.count("polarity").alias("valid_reviews"),
        F.sum("polarity").alias("total_polarity"),
    ]


def polarity_merge_aggs() -> list[Column]:
    """Return aggregates that merge partial results from :func:`polarity_aggs`."""
    return [F.sum(name).alias(name) for name in ("valid_reviews", "total_polarity")]


def negative_reviews() -> Column:
    """Return an aggregate that counts parsed reviews with negative polarity."""
    return F.count_if(F.col("polarity") < 0).alias("negative_reviews")


def avg_polarity() -> Column:
    """Compute mean polarity from totals, rounded to two decimals (0.00 if no valid reviews)."""
    return rounded_mean_or_zero("total_polarity", "valid_reviews").alias("avg_polarity")


def compute_review_totals(
    reviews: DataFrame, rules: SentimentRules = STANDARD_SENTIMENT
) -> DataFrame:
    """Compute ``valid_reviews`` and ``total_polarity`` for each app with a valid review."""
    totals = parse_reviews(reviews, rules).groupBy("app").agg(*polarity_aggs())
    return totals.filter(F.col("valid_reviews") > 0)


def min_category() -> Column:
    """Return an aggregate that resolves conflicting listings to the minimum non-empty category."""
    return F.min(null_if_empty(clean_key("category"))).alias("category")


def resolve_app_categories(listings: DataFrame) -> DataFrame:
    """Return one ``category`` per categorized app, regardless of content rating."""
    categories = listings.groupBy(clean_key("app").alias("app")).agg(min_category())
    return categories.filter(F.col("category").isNotNull())


def get_eligible_apps(
    listings: DataFrame, rules: SentimentRules = STANDARD_SENTIMENT
) -> DataFrame:
    """Return each app's minimum ``category`` among listings with the target content rating."""
    return (
        listings.filter(rules.suits_audience())
        .groupBy(rules.app())
        .agg(F.min(rules.eligible_category()).alias("category"))
        .filter(F.col("category").isNotNull())
    )


def join_app_totals(
    listings: DataFrame, reviews: DataFrame, rules: SentimentRules = STANDARD_SENTIMENT
) -> DataFrame:
    """Join review totals to the ``category`` of each eligible app with a valid review."""
    return compute_review_totals(reviews, rules).join(
        get_eligible_apps(listings, rules), "app"
    )


def app_merge_aggs() -> list[Column]:
    """Return aggregates that merge an app's partial eligible ``category`` and review totals."""
    return [F.min("category").alias("category"), *polarity_merge_aggs()]


def aggregate_mixed_records(
    records: DataFrame, rules: SentimentRules = STANDARD_SENTIMENT
) -> DataFrame:
    """Compute each app's eligible ``category`` and review totals from mixed records in one scan.

    Spark uses sort aggregation for ``min`` on strings. Records are therefore hash-aggregated by app
    and category first, so only a few rows per app need sorting.
    """
    projected = records.select(
        rules.app(),
        rules.eligible_category().alias("category"),
        rules.polarity().alias("polarity"),
    )
    by_category = projected.groupBy("app", "category").agg(*polarity_aggs())
    return by_category.groupBy("app").agg(*app_merge_aggs())


def build_well_liked_report(
    app_totals: DataFrame, rules: SentimentRules = STANDARD_SENTIMENT
) -> DataFrame:
    """Build the report from one row per app with its eligible category and review totals."""
    well_liked = app_totals.filter(F.col("category").isNotNull() & rules.passes())
    return well_liked.select("app", "category", "valid_reviews", avg_polarity())


def well_liked_apps(
    listings: DataFrame, reviews: DataFrame, rules: SentimentRules = STANDARD_SENTIMENT
) -> DataFrame:
    """Return apps with the target content rating that meet the count and polarity thresholds."""
    return build_well_liked_report(join_app_totals(listings, reviews, rules), rules)

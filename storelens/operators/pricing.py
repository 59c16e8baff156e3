"""Shared transformations for pricing reports: free and paid app counts, and mean paid price."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.numbers import (
    DECIMAL_18_2,
    parse_price,
    rounded_mean,
    rounded_mean_or_zero,
)
from storelens.functions.text import clean_key

FREE, PAID = "Free", "Paid"
TOTAL_COLS = ("free_apps", "paid_apps", "paid_total")
REPORT_SCHEMA = f"category string, free_apps bigint, paid_apps bigint, avg_paid_price {DECIMAL_18_2}"


@dataclass(frozen=True)
class PricingRules:
    """Options for classifying and aggregating listings.

    Attributes:
        trim: Trim categories and types before comparing them.
        known_types_only: Exclude listings whose type is neither Free nor Paid, instead of counting
            them as free.
        zero_if_unpaid: Report a mean price of 0.00 instead of null when there are no paid listings.
    """

    trim: bool = True
    known_types_only: bool = False
    zero_if_unpaid: bool = True


STANDARD_PRICING = PricingRules()
STRICT_PRICING = PricingRules(known_types_only=True)
VERBATIM_PRICING = PricingRules(trim=False, zero_if_unpaid=False)


def is_paid(rules: PricingRules = STANDARD_PRICING) -> Column:
    """Check whether a listing's type is Paid. The result is never null."""
    return clean_key("type", rules.trim) == PAID


def classify_pricing(
    listings: DataFrame, rules: PricingRules = STANDARD_PRICING
) -> DataFrame:
    """Clean ``category``, and add ``is_free`` and ``paid_price``.

    Listings with neither are excluded from all pricing metrics: paid listings with an unparseable
    price, and unknown types under ``known_types_only``. Prices of free listings are never parsed.
    """
    is_free = (
        clean_key("type", rules.trim) == FREE
        if rules.known_types_only
        else ~is_paid(rules)
    )
    return listings.withColumns(
        {
            "category": clean_key("category", rules.trim),
            "is_free": is_free,
            "paid_price": F.when(is_paid(rules), parse_price()),
        }
    )


def get_paid_listings(listings: DataFrame) -> DataFrame:
    """Return paid listings with a valid, parsed ``price`` and cleaned app names and categories."""
    paid_df = classify_pricing(listings).filter(F.col("paid_price").isNotNull())
    return paid_df.withColumns({"app": clean_key("app"), "price": F.col("paid_price")})


def pricing_aggs() -> list[Column]:
    """Return aggregate expressions that compute pricing totals from classified listings."""
    return [
        F.count_if("is_free").alias("free_apps"),
        F.count("paid_price").alias("paid_apps"),
        F.sum("paid_price").alias("paid_total"),
    ]


def pricing_merge_aggs() -> list[Column]:
    """Return aggregate expressions that merge partial totals from :func:`pricing_aggs`."""
    return [F.sum(name).alias(name) for name in TOTAL_COLS]


def has_listings() -> Column:
    """Check whether a totals row includes at least one listing."""
    return F.col("free_apps") + F.col("paid_apps") > 0


def pricing_metrics(rules: PricingRules = STANDARD_PRICING) -> list[Column]:
    """Return the free app count, paid app count and mean paid price for a totals row."""
    mean_fn = rounded_mean_or_zero if rules.zero_if_unpaid else rounded_mean
    avg_price = mean_fn("paid_total", "paid_apps").alias("avg_paid_price")
    return [F.col("free_apps"), F.col("paid_apps"), avg_price]


def build_pricing_report(
    totals: DataFrame, *keys: str, rules: PricingRules = STANDARD_PRICING
) -> DataFrame:
    """Select the keys and pricing metrics for each totals row with at least one listing."""
    return totals.filter(has_listings()).select(*keys, *pricing_metrics(rules))


def compute_category_totals(
    listings: DataFrame, rules: PricingRules = STANDARD_PRICING
) -> DataFrame:
    """Compute :func:`pricing_aggs` for each category, even if all its listings are excluded."""
    return classify_pricing(listings, rules).groupBy("category").agg(*pricing_aggs())


def category_pricing(
    listings: DataFrame, rules: PricingRules = STANDARD_PRICING
) -> DataFrame:
    """Report free and paid app counts and mean paid price per category, without deduplicating."""
    return build_pricing_report(
        compute_category_totals(listings, rules), "category", rules=rules
    )

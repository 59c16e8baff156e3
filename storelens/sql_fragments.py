"""Shared DuckDB SQL fragments for computing expected query results independently of Spark.

Each package defines its reference SQL in ``expected_sql``, and the tests compare query results
against it. The SQL runs on views named after the tables in a data directory.
"""

from __future__ import annotations

from storelens.sources.schemas import (
    LISTING_COLUMNS,
    LISTING_HEADER,
    REVIEW_COLUMNS,
    REVIEW_HEADER,
)

NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",][^,]*|'
HEADERS = f"('{LISTING_HEADER}', '{REVIEW_HEADER}')"
WELL_LIKED_PREDICATE = "n >= 50 AND total >= 0.3 * n"


def trim(expr: str) -> str:
    """Return SQL that trims leading and trailing spaces and control characters."""
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def key(expr: str) -> str:
    """Return SQL that normalizes a key by trimming it and replacing null with an empty string."""
    return f"coalesce({trim(expr)}, '')"


def number(expr: str, sql_type: str) -> str:
    """Return SQL that trims a string and casts it to a number, or null if it is invalid."""
    trimmed = trim(expr)
    return f"if(regexp_full_match({trimmed}, '{NUMBER_PATTERN}'), try_cast({trimmed} AS {sql_type}), NULL)"


def price(expr: str = "price") -> str:
    """Return SQL that parses a price string as a decimal."""
    return number(f"replace({expr}, '$', '')", "DECIMAL(18,2)")


def polarity(expr: str = "sentiment_polarity") -> str:
    """Return SQL that parses a polarity string as a decimal."""
    return number(expr, "DECIMAL(28,20)")


def stars() -> str:
    """Return SQL for a listing's rating, or null if it is not a number from 1 to 5."""
    rating = number("rating", "DOUBLE")
    return f"if({rating} BETWEEN 1 AND 5, {rating}, NULL)"


def mean(total: str = "total", count: str = "n", empty: str = "0") -> str:
    """Return SQL for the exact mean to two decimals, using integers as DuckDB divides in doubles."""
    half_hundredths = f"floor(abs({total}) * 200)::HUGEINT"
    hundredths = (
        f"sign({total}) * (({half_hundredths} + {count}) // (2 * nullif({count}, 0)))"
    )
    return f"coalesce(({hundredths})::DECIMAL(20,0) * 0.01, {empty})::DECIMAL(18,2)"


def quoted(expr: str) -> str:
    """Return SQL that formats a string as a CSV field, quoting it if needed."""
    quoted_field = f"""'"' || replace({expr}, '"', '""') || '"'"""
    return f"""if(regexp_matches({expr}, '[,"]'), {quoted_field}, {expr})"""


def utc_day(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def raw_record_ctes(strict: bool = False) -> str:
    """Return CTEs that parse raw lines into ``classified``, ``raw_listings`` and ``raw_reviews``."""
    content = "rtrim(line, ',')" if strict else "line"
    is_header = "fields[1] = 'App'" if strict else f"line IN {HEADERS}"
    listing_cols, review_cols = (
        ", ".join(f"fields[{index}] AS {name}" for index, name in enumerate(columns, 1))
        for columns in (LISTING_COLUMNS, REVIEW_COLUMNS)
    )
    return f"""
    split_lines AS (
        SELECT *, if(
            regexp_full_match({content} || ',', '(?:(?:{CSV_FIELD_PATTERN}),)+'),
            list_transform(
                regexp_extract_all({content} || ',', '({CSV_FIELD_PATTERN}),', 1),
                lambda f: if(f[1] = '"', replace(f[2:-2], '""', '"'), f)),
            NULL) AS fields
        FROM store_lines),
    classified AS (
        SELECT *, CASE
            WHEN {trim("line")} = '' THEN 'blank'
            WHEN {is_header} THEN 'header'
            WHEN len(fields) = 13 THEN 'listing'
            WHEN len(fields) = 5 THEN 'review'
            ELSE 'malformed' END AS kind
        FROM split_lines),
    raw_listings AS (SELECT {listing_cols} FROM classified WHERE kind = 'listing'),
    raw_reviews AS (SELECT {review_cols} FROM classified WHERE kind = 'review')"""


def listings(source: str = "apps") -> str:
    """Return a subquery for listings with normalized keys and a decimal price."""
    return f"""(
        SELECT * REPLACE (
            {key("app")} AS app, {key("category")} AS category, {key("type")} AS type,
            coalesce(content_rating, '') AS content_rating, {price()} AS price)
        FROM {source})"""


def pricing_listings(source: str = "apps") -> str:
    """Return a subquery for cleaned listings used in pricing. ``paid_price`` is null for free apps."""
    return f"""(
        SELECT *, if(type = 'Paid', price, NULL) AS paid_price FROM {listings(source)}
        WHERE type <> 'Paid' OR price IS NOT NULL)"""


def pricing_aggregates(empty: str = "0") -> str:
    """Return SQL for the free app count, paid app count and average paid price."""
    return f"""
        count(*) - count(paid_price) AS free_apps, count(paid_price) AS paid_apps,
        {mean("sum(paid_price)", "count(paid_price)", empty)} AS avg_paid_price"""


def category_pricing(source: str = "apps") -> str:
    """Return a subquery for the category pricing report."""
    return f"(SELECT category, {pricing_aggregates()} FROM {pricing_listings(source)} GROUP BY category)"


def scored(source: str = "app_reviews") -> str:
    """Return a subquery for reviews with a normalized app name and a parsed ``polarity``."""
    return f"(SELECT * REPLACE ({key('app')} AS app), {polarity()} AS polarity FROM {source})"


def valid_reviews(source: str = "app_reviews") -> str:
    """Return a subquery for scored reviews with a non-null polarity."""
    return f"(SELECT * FROM {scored(source)} WHERE polarity IS NOT NULL)"


def totals(source: str = "app_reviews") -> str:
    """Return a subquery for the count ``n`` and sum ``total`` of each app's polarities."""
    return f"(SELECT app, count(*) AS n, sum(polarity) AS total FROM {valid_reviews(source)} GROUP BY app)"


def categories(source: str = "apps", condition: str = "true") -> str:
    """Return a subquery for each app's minimum non-empty category among matching listings."""
    return f"""(
        SELECT app, min(category) AS category FROM {listings(source)}
        WHERE category <> '' AND {condition} GROUP BY app)"""


def eligible_apps(source: str = "apps") -> str:
    """Return a subquery for apps rated Everyone, with their categories."""
    return categories(source, "content_rating = 'Everyone'")


def well_liked_report(
    listing_source: str = "apps", review_source: str = "app_reviews"
) -> str:
    """Return a subquery for the well-liked report."""
    return f"""(
        SELECT app, category, n AS valid_reviews, {mean()} AS avg_polarity
        FROM {totals(review_source)} JOIN {eligible_apps(listing_source)} USING (app)
        WHERE {WELL_LIKED_PREDICATE})"""


DEDUPLICATED_FEED = "(SELECT DISTINCT * FROM review_feed)"
DEDUPLICATED_UPDATES = "(SELECT DISTINCT * FROM app_updates)"
AVG_POLARITY = f"{mean('sum(polarity)', 'count(polarity)')} AS avg_polarity"
PRICING_VALUE = (
    "concat_ws(', ', free_apps, paid_apps, coalesce(avg_paid_price::VARCHAR, 'NaN'))"
)
SENTIMENT_VALUE = "concat_ws(', ', category, valid_reviews, avg_polarity)"

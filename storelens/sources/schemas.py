"""Schemas for the CSV exports and the tables in a data directory."""

from __future__ import annotations

from collections.abc import Iterable

# Header lines of the listing and review exports.
LISTING_HEADER = (
    "App,Category,Rating,Reviews,Size,Installs,Type,Price,Content Rating,Genres,"
    "Last Updated,Current Ver,Android Ver"
)
REVIEW_HEADER = (
    "App,Translated_Review,Sentiment,Sentiment_Polarity,Sentiment_Subjectivity"
)


def _parse_column_names(header: str) -> tuple[str, ...]:
    return tuple(header.lower().replace(" ", "_").split(","))


def _build_string_schema(columns: Iterable[str]) -> str:
    return ", ".join(f"{name} string" for name in columns)


LISTING_COLUMNS = _parse_column_names(LISTING_HEADER)
REVIEW_COLUMNS = _parse_column_names(REVIEW_HEADER)

# Any export field may contain invalid data, so all are read as strings and jobs cast what they need.
LISTINGS_SCHEMA = _build_string_schema(LISTING_COLUMNS)
REVIEWS_SCHEMA = _build_string_schema(REVIEW_COLUMNS)
LINES_SCHEMA = "file_name string, line_no bigint, line string"
REVIEW_FEED_SCHEMA = (
    f"review_id bigint, posted_at timestamp, received_at timestamp, {REVIEWS_SCHEMA}"
)
LISTING_UPDATES_SCHEMA = (
    f"update_id bigint, crawled_at timestamp, delisted boolean, {LISTINGS_SCHEMA}"
)
FLIGHTS_SCHEMA = (
    "airport string, airline string, year bigint, month bigint, direction string, "
    "n_flights bigint, avg_delay double, n_late bigint"
)

TABLE_SCHEMAS = {
    "apps": LISTINGS_SCHEMA,
    "app_reviews": REVIEWS_SCHEMA,
    "store_lines": LINES_SCHEMA,
    "review_feed": REVIEW_FEED_SCHEMA,
    "app_updates": LISTING_UPDATES_SCHEMA,
    "flights": FLIGHTS_SCHEMA,
}

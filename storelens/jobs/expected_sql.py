"""DuckDB reference queries that define the expected results of the batch jobs."""

from __future__ import annotations

from storelens import sql_fragments as sql
from storelens.sources.schemas import LISTING_COLUMNS, REVIEW_COLUMNS

_PRICING_LINE = f"{sql.quoted('category')} || chr(9) || {sql.PRICING_VALUE} AS line"
_SENTIMENT_LINE = f"{sql.quoted('app')} || chr(9) || {sql.SENTIMENT_VALUE} AS line"

CATEGORY_PRICING = f"""
    WITH {sql.raw_record_ctes()}
    SELECT *, {_PRICING_LINE} FROM {sql.category_pricing("raw_listings")}"""

APP_SENTIMENT = f"""
    WITH {sql.raw_record_ctes()}
    SELECT *, {_SENTIMENT_LINE} FROM {sql.well_liked_report("raw_listings", "raw_reviews")}"""

CATEGORY_PRICING_STRICT = f"""
    WITH {sql.raw_record_ctes(strict=True)},
    known AS (SELECT * FROM raw_listings WHERE {sql.trim("type")} IN ('Free', 'Paid'))
    SELECT *, {_PRICING_LINE} FROM {sql.category_pricing("known")}"""

APP_SENTIMENT_ROUNDED = f"""
    WITH {sql.raw_record_ctes(strict=True)},
    labelled AS (SELECT * FROM raw_reviews WHERE sentiment <> 'nan'),
    listed AS (
        SELECT {sql.key("app")} AS app, min(category) AS category FROM raw_listings
        WHERE content_rating = 'Everyone' AND category <> '' GROUP BY 1),
    report AS (
        SELECT app, category, n AS valid_reviews, {sql.mean()} AS avg_polarity
        FROM {sql.totals("labelled")} JOIN listed USING (app))
    SELECT *, {_SENTIMENT_LINE} FROM report WHERE valid_reviews >= 50 AND avg_polarity >= 0.3"""

CATEGORY_PRICING_VERBATIM = f"""
    WITH kept AS (
        SELECT coalesce(category, '') AS category,
            if(type = 'Paid', {sql.price()}, NULL) AS paid_price
        FROM apps WHERE type IS DISTINCT FROM 'Paid' OR {sql.price()} IS NOT NULL)
    SELECT *, {_PRICING_LINE}
    FROM (SELECT category, {sql.pricing_aggregates(empty="NULL")} FROM kept GROUP BY category)"""

APP_SENTIMENT_VERBATIM = f"""
    WITH listed AS (
        SELECT coalesce(app, '') AS app, min(category) AS category FROM apps
        WHERE content_rating = 'Everyone' AND category <> '' GROUP BY 1),
    reviewed AS (
        SELECT coalesce(app, '') AS app, count({sql.polarity()}) AS n,
            sum({sql.polarity()}) AS total
        FROM app_reviews GROUP BY 1),
    report AS (
        SELECT app, category, n AS valid_reviews, {sql.mean()} AS avg_polarity
        FROM reviewed JOIN listed USING (app) WHERE {sql.WELL_LIKED_PREDICATE})
    SELECT *, {_SENTIMENT_LINE} FROM report"""

SORTED_APP_REPORT = f"""
    WITH report AS (
        SELECT app, category, n AS valid_reviews, {sql.mean()} AS avg_polarity
        FROM {sql.totals()} JOIN {sql.eligible_apps()} USING (app))
    SELECT app, row_number() OVER (ORDER BY {sql.quoted("app")}) AS line_no, {_SENTIMENT_LINE}
    FROM report"""

STORE_REPORTS_RESUMABLE = f"""
    WITH {sql.raw_record_ctes()}
    SELECT 'category' AS report, category AS report_key, {sql.PRICING_VALUE} AS report_value
    FROM {sql.category_pricing("raw_listings")}
    UNION ALL
    SELECT 'sentiment', app, {sql.SENTIMENT_VALUE}
    FROM {sql.well_liked_report("raw_listings", "raw_reviews")}"""

AIRPORT_DELAY = """
    SELECT airport,
        sum(avg_delay * n_flights) FILTER (direction = 'A')
            / sum(n_flights) FILTER (direction = 'A') AS avg_arrival_delay,
        sum(avg_delay * n_flights) FILTER (direction = 'D')
            / sum(n_flights) FILTER (direction = 'D') AS avg_departure_delay
    FROM flights
    WHERE airport IS NOT NULL AND direction IN ('A', 'D') AND n_flights > 0 AND isfinite(avg_delay)
    GROUP BY airport"""

AIRLINE_LATE_SHARE = """
    SELECT airline, year, 100 * sum(n_late) / sum(n_flights) AS late_pct
    FROM flights
    WHERE airline IS NOT NULL AND year IS NOT NULL
        AND n_flights > 0 AND n_late BETWEEN 0 AND n_flights
    GROUP BY airline, year HAVING 2 * sum(n_late) >= sum(n_flights)"""


def _ingest_select_list(
    columns: tuple[str, ...], keys: tuple[str, ...], **typed_exprs: str
) -> str:
    string_exprs = {
        name: f"nullif({sql.trim(name) if name in keys else name}, '')"
        for name in columns
    }
    return ", ".join(
        f"{expr} AS {name}" for name, expr in {**string_exprs, **typed_exprs}.items()
    )


INGEST_APPS = f"""
    WITH {sql.raw_record_ctes()}
    SELECT {_ingest_select_list(LISTING_COLUMNS, ("app", "category", "type"), price=sql.price())}
    FROM raw_listings"""

INGEST_REVIEWS = f"""
    WITH {sql.raw_record_ctes()}
    SELECT {_ingest_select_list(REVIEW_COLUMNS, ("app",), sentiment_polarity=sql.polarity())}
    FROM raw_reviews"""

INGEST_MIXED = f"""
    WITH {sql.raw_record_ctes()}
    SELECT file_name, count(*) AS total_lines,
        count(*) FILTER (kind = 'blank') AS blank_lines,
        count(*) FILTER (kind = 'header') AS header_lines,
        count(*) FILTER (kind = 'listing') AS listing_lines,
        count(*) FILTER (kind = 'review') AS review_lines,
        count(*) FILTER (kind = 'malformed') AS malformed_lines
    FROM classified GROUP BY file_name"""

QUARANTINE_BAD_LINES = f"""
    WITH {sql.raw_record_ctes()},
    judged AS (
        SELECT file_name, line_no, CASE
            WHEN fields IS NULL THEN 'bad_quoting'
            WHEN len(fields) NOT IN (5, 13) THEN 'field_count'
            WHEN len(fields) = 13 AND {sql.trim("fields[7]")} = 'Paid'
                AND {sql.price("fields[8]")} IS NULL THEN 'bad_price'
            WHEN len(fields) = 5 AND {sql.trim("fields[4]")} <> 'nan'
                AND {sql.polarity("fields[4]")} IS NULL THEN 'bad_polarity' END AS reason, line
        FROM classified WHERE kind NOT IN ('blank', 'header'))
    SELECT * FROM judged WHERE reason IS NOT NULL"""

TYPED_APP_CATALOG = rf"""
    WITH plain AS (SELECT {sql.trim("COLUMNS(*)")} AS '\0' FROM apps)
    SELECT coalesce(app, '') AS app, coalesce(category, '') AS category,
        coalesce(type = 'Paid', false) AS is_paid, {sql.price()} AS price, {sql.stars()} AS rating,
        try_cast(regexp_extract(reviews, '^[0-9]+$') AS BIGINT) AS review_count,
        try_cast(
            try_cast(regexp_extract(size, '^([0-9]+(\.[0-9]+)?)[kM]$', 1) AS DECIMAL(30,10))
            * if(size[-1] = 'k', 1000, 1000000) AS BIGINT) AS size_bytes,
        try_cast(regexp_extract(translate(installs, ',+', ''), '^[0-9]+$') AS BIGINT)
            AS min_installs,
        if(regexp_full_match(last_updated, '[A-Z][a-z]+ [0-9]{{1,2}}, [0-9]{{4}}'),
            try_strptime(last_updated, '%B %d, %Y')::DATE, NULL) AS last_updated,
        list_filter(pieces, lambda g, i: g <> '' AND list_position(pieces, g) = i) AS genres
    FROM (
        SELECT *, list_transform(
            string_split(coalesce(genres, ''), ';'), lambda g: {sql.trim("g")}) AS pieces
        FROM plain)"""

APP_CATALOG_DEDUP = f"""
    SELECT *, count(*) OVER (PARTITION BY app) AS listings
    FROM (SELECT * REPLACE ({sql.key("app")} AS app) FROM apps)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY app
        ORDER BY try_cast(regexp_extract(reviews, '^[0-9]{{1,18}}$') AS BIGINT) DESC NULLS LAST,
            {", ".join(f"{name} NULLS FIRST" for name in LISTING_COLUMNS)})"""


def _sign_bucket(number: str) -> str:
    return f"""CASE sign({number}) WHEN -1 THEN 'negative' WHEN 0 THEN 'zero'
        WHEN 1 THEN 'positive' ELSE 'unreadable' END"""


def _union_crawls(old: str, new: str) -> str:
    return f"(SELECT false AS is_new, * FROM {old} UNION ALL SELECT true, * FROM {new})"


_LISTINGS = _union_crawls("apps", "raw_listings")
_REVIEWS = _union_crawls("app_reviews", "raw_reviews")

CRAWL_RELEASE_GATE = f"""
    WITH {sql.raw_record_ctes()},
    cells AS (
        SELECT is_new, unnest(['category', 'type', 'content_rating', 'price']) AS field,
            unnest([{sql.key("category")}, {sql.key("type")}, coalesce(content_rating, ''),
                {_sign_bucket(sql.price())}]) AS bucket
        FROM {_LISTINGS}
        UNION ALL
        SELECT is_new, unnest(['sentiment', 'sentiment_polarity']),
            unnest([{sql.key("sentiment")}, {_sign_bucket(sql.polarity())}])
        FROM {_REVIEWS}),
    counts AS (
        SELECT field, bucket, count(*) FILTER (NOT is_new) AS old_rows,
            count(*) FILTER (is_new) AS new_rows,
            sum(old_rows) OVER (PARTITION BY field) AS n_old,
            sum(new_rows) OVER (PARTITION BY field) AS n_new
        FROM cells GROUP BY field, bucket)
    SELECT field, bucket, old_rows, new_rows,
        sum(abs(old_rows * n_new - new_rows * n_old)) OVER (PARTITION BY field)
            / nullif(2 * n_old * n_new, 0) AS drift,
        coalesce(drift <= 0.1, false) AS passed
    FROM counts"""

_TRIMMED_FIELDS = ", ".join(f"{sql.key(name)} AS {name}" for name in LISTING_COLUMNS)
_CHANGED_FIELDS = ", ".join(
    f"""if(list_sort(list(DISTINCT {name}) FILTER (is_new))
        <> list_sort(list(DISTINCT {name}) FILTER (NOT is_new)), '{name}', NULL)"""
    for name in LISTING_COLUMNS
)

CRAWL_CHANGE_SET = f"""
    WITH {sql.raw_record_ctes()},
    listings AS (SELECT DISTINCT is_new, {_TRIMMED_FIELDS} FROM {_LISTINGS})
    SELECT app,
        CASE WHEN bool_and(is_new) THEN 'added' WHEN bool_or(is_new) THEN 'changed'
            ELSE 'missing' END AS status,
        count(*) FILTER (NOT is_new) AS old_listings, count(*) FILTER (is_new) AS new_listings,
        list_filter([{_CHANGED_FIELDS}], lambda name: name IS NOT NULL) AS changed_fields
    FROM listings WHERE app <> '' GROUP BY app
    HAVING count(*) <> 2 * count(DISTINCT ({", ".join(LISTING_COLUMNS)}))"""

"""Expected results of the incremental jobs, as DuckDB SQL queries over the full dataset."""

from __future__ import annotations

from storelens import sql_fragments as sql

APP_CATALOG_UPSERT = f"""
    WITH listed AS (SELECT * REPLACE ({sql.key("app")} AS app) FROM apps),
    latest AS (
        SELECT * FROM (SELECT * REPLACE ({sql.key("app")} AS app) FROM app_updates)
        QUALIFY row_number() OVER (PARTITION BY app ORDER BY crawled_at DESC, update_id DESC) = 1)
    SELECT * FROM listed ANTI JOIN latest USING (app)
    UNION ALL BY NAME
    SELECT * EXCLUDE (delisted) FROM latest WHERE NOT delisted"""

LISTING_HISTORY = f"""
    WITH visits AS (
        SELECT *, (delisted, category, type, price, content_rating) AS state
        FROM {sql.listings("app_updates")}
        QUALIFY row_number() OVER (PARTITION BY app, crawled_at ORDER BY update_id DESC) = 1),
    changes AS (
        SELECT * FROM visits
        QUALIFY delisted
            OR state IS DISTINCT FROM lag(state) OVER (PARTITION BY app ORDER BY crawled_at))
    SELECT app, crawled_at AS valid_from,
        lead(crawled_at) OVER (PARTITION BY app ORDER BY crawled_at) AS valid_to,
        category, type, price, content_rating
    FROM changes QUALIFY NOT delisted"""

CATEGORY_PRICING_REFRESH = f"""
    WITH updates AS (
        SELECT * REPLACE ({sql.key("app")} AS app),
            date_trunc('month', {sql.utc_day("crawled_at")})::DATE AS crawl_month
        FROM app_updates),
    months AS (SELECT DISTINCT crawl_month AS month_start FROM updates),
    latest AS (
        SELECT * FROM months JOIN updates ON crawl_month <= month_start
        QUALIFY 1 = row_number() OVER (
            PARTITION BY month_start, app ORDER BY crawled_at DESC, update_id DESC)),
    catalogs AS (
        SELECT * FROM (SELECT * REPLACE ({sql.key("app")} AS app) FROM months, apps)
            ANTI JOIN latest USING (month_start, app)
        UNION ALL BY NAME
        SELECT * FROM latest WHERE NOT delisted)
    SELECT month_start, category, {sql.pricing_aggregates()}
    FROM {sql.pricing_listings("catalogs")} GROUP BY month_start, category"""

REVIEW_TOTALS_MERGE = f"""
    WITH everything AS (SELECT * FROM app_reviews UNION ALL BY NAME SELECT * FROM {sql.DEDUPLICATED_FEED})
    SELECT app, count(*) AS valid_reviews, count(review_id) AS new_reviews,
        sum(polarity) AS total_polarity, {sql.AVG_POLARITY}, max(received_at) AS last_received_at
    FROM {sql.valid_reviews("everything")} GROUP BY app"""

APP_SENTIMENT_CHANGES = f"""
    WITH everything AS (SELECT * FROM app_reviews UNION ALL BY NAME SELECT * FROM {sql.DEDUPLICATED_FEED})
    SELECT app,
        CASE WHEN o.category IS NULL THEN 'entered' WHEN n.category IS NULL THEN 'left'
            ELSE 'changed' END AS status,
        o.valid_reviews AS old_reviews, o.avg_polarity AS old_polarity,
        n.valid_reviews AS new_reviews, n.avg_polarity AS new_polarity
    FROM {sql.well_liked_report()} o FULL JOIN {sql.well_liked_report(review_source="everything")} n USING (app)
    WHERE old_reviews IS DISTINCT FROM new_reviews OR old_polarity <> new_polarity"""

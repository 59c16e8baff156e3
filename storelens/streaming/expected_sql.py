"""DuckDB reference queries that compute each streaming job's expected result on the full dataset."""

from __future__ import annotations

from storelens import sql_fragments as sql

_DATED_REVIEWS_CTE = f"""
    dated AS (
        SELECT *, {sql.utc_day("posted_at")} AS posted_day
        FROM {sql.valid_reviews(sql.DEDUPLICATED_FEED)} WHERE posted_at IS NOT NULL)"""

STREAM_INGEST_MIXED = f"""
    WITH {sql.raw_record_ctes()}
    SELECT {sql.key("fields[1]")} AS app, count(*) FILTER (kind = 'listing') AS listing_rows,
        count(*) FILTER (kind = 'review') AS review_rows
    FROM classified WHERE kind IN ('listing', 'review') GROUP BY ALL"""

STREAM_CATEGORY_PRICING = f"""
    WITH {sql.raw_record_ctes()} SELECT * FROM {sql.category_pricing("raw_listings")}"""

STREAM_APP_SENTIMENT = f"""
    WITH {sql.raw_record_ctes()} SELECT * FROM {sql.well_liked_report("raw_listings", "raw_reviews")}"""

STREAM_REVIEW_ARCHIVE = f"""
    SELECT coalesce({sql.utc_day("posted_at")}::VARCHAR, 'unknown') AS posted_day,
        count(*) AS n_reviews,
        count(*) FILTER (received_at > posted_at + INTERVAL 1 HOUR) AS late_reviews,
        max(received_at) AS last_received_at
    FROM {sql.DEDUPLICATED_FEED} GROUP BY ALL"""

STREAM_CATEGORY_DAILY_POLARITY = f"""
    WITH {_DATED_REVIEWS_CTE}
    SELECT category, posted_day, count(*) AS valid_reviews,
        count(*) FILTER (polarity < 0) AS negative_reviews, {sql.AVG_POLARITY}
    FROM dated JOIN {sql.categories()} USING (app) GROUP BY category, posted_day"""

STREAM_FIRST_QUALIFICATION = f"""
    WITH {_DATED_REVIEWS_CTE},
    running AS (
        SELECT DISTINCT app, posted_day,
            count(*) OVER so_far AS n, sum(polarity) OVER so_far AS total
        FROM dated WINDOW so_far AS (PARTITION BY app ORDER BY posted_day)),
    overall AS (
        SELECT app, count(*) >= 50 AND sum(polarity) >= 0.3 * count(*) AS still_qualifies
        FROM dated GROUP BY app)
    SELECT app, posted_day AS first_day, n AS valid_reviews, {sql.mean()} AS avg_polarity,
        still_qualifies
    FROM running JOIN overall USING (app) WHERE {sql.WELL_LIKED_PREDICATE}
    QUALIFY row_number() OVER (PARTITION BY app ORDER BY posted_day) = 1"""

STREAM_NEGATIVE_ALERTS = f"""
    WITH {_DATED_REVIEWS_CTE}
    SELECT app, to_timestamp((floor(epoch(posted_at) / 3600) - back) * 3600) AS window_start,
        count(*) AS valid_reviews, {sql.AVG_POLARITY}
    FROM dated, range(6) AS hours(back)
    GROUP BY app, window_start HAVING count(*) >= 10 AND sum(polarity) <= -0.3 * count(*)"""

STREAM_REVIEW_BURSTS = f"""
    WITH {_DATED_REVIEWS_CTE},
    marked AS (
        SELECT *, posted_at > lag(posted_at) OVER (PARTITION BY app ORDER BY posted_at)
            + INTERVAL 30 MINUTE AS after_break
        FROM dated),
    numbered AS (
        SELECT *,
            count(*) FILTER (after_break) OVER (PARTITION BY app ORDER BY posted_at) AS stretch
        FROM marked)
    SELECT app, min(posted_at) AS first_posted_at, max(posted_at) AS last_posted_at,
        count(*) AS valid_reviews, {sql.AVG_POLARITY}
    FROM numbered GROUP BY app, stretch HAVING count(*) >= 5"""

STREAM_REVIEWS_AFTER_UPDATE = f"""
    WITH {_DATED_REVIEWS_CTE}
    SELECT update_id, app, crawled_at, count(*) AS valid_reviews, {sql.AVG_POLARITY}
    FROM {sql.listings(sql.DEDUPLICATED_UPDATES)} JOIN dated USING (app)
    WHERE NOT delisted AND posted_at >= crawled_at AND posted_at < crawled_at + INTERVAL 24 HOUR
    GROUP BY update_id, app, crawled_at"""

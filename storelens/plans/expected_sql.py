"""DuckDB reference queries that define the expected results of the batch analyses."""

from __future__ import annotations

import string

from storelens import sql_fragments as sql
from storelens.sources.schemas import LISTING_COLUMNS

# Flights

_HAS_VALID_DELAY = "n_flights > 0 AND isfinite(avg_delay)"
_AIRLINE_YEARS_CTE = """
    years AS (
        SELECT airline, year, sum(n_flights)::BIGINT AS n_flights, sum(n_late) AS n_late,
            100 * sum(n_late) / sum(n_flights) AS late_pct
        FROM flights
        WHERE airline IS NOT NULL AND year IS NOT NULL
            AND n_flights > 0 AND n_late BETWEEN 0 AND n_flights
        GROUP BY airline, year)"""

AIRPORT_DELAY_TREND = f"""
    WITH months AS (
        SELECT airport, direction, year, month, year * 12 + month AS month_no,
            sum(n_flights)::BIGINT AS n_flights, sum(n_flights * avg_delay) AS minutes
        FROM flights
        WHERE airport IS NOT NULL AND year IS NOT NULL AND month BETWEEN 1 AND 12
            AND direction IN ('A', 'D') AND {_HAS_VALID_DELAY}
        GROUP BY ALL)
    SELECT airport, direction, m.year, m.month, m.n_flights,
        any_value(m.minutes) / m.n_flights AS month_delay,
        sum(e.minutes) FILTER (e.month_no > m.month_no - 12)
            / sum(e.n_flights) FILTER (e.month_no > m.month_no - 12) AS trailing_delay,
        max(e.minutes / e.n_flights) FILTER (e.month_no = m.month_no - 12) AS prior_year_delay
    FROM months m JOIN months e USING (airport, direction)
    WHERE e.month_no BETWEEN m.month_no - 12 AND m.month_no
    GROUP BY airport, direction, m.year, m.month, m.n_flights"""

AIRLINE_LATE_RANKING = f"""
    WITH {_AIRLINE_YEARS_CTE}
    SELECT y.airline, y.year, y.n_flights, y.late_pct,
        rank() OVER (PARTITION BY y.year ORDER BY y.late_pct DESC) AS place,
        p.late_pct AS prior_late_pct
    FROM years y LEFT JOIN years p ON p.airline = y.airline AND p.year = y.year - 1"""

AIRLINE_LATE_STREAKS = f"""
    WITH {_AIRLINE_YEARS_CTE},
    bad AS (
        SELECT *, year - row_number() OVER (PARTITION BY airline ORDER BY year) AS streak
        FROM years WHERE 2 * n_late >= n_flights)
    SELECT airline, min(year) AS first_year, max(year) AS last_year, count(*) AS n_years,
        100 * sum(n_late) / sum(n_flights) AS late_pct
    FROM bad GROUP BY airline, streak"""

AIRLINE_VS_AIRPORT_DELAY = f"""
    WITH pairs AS (
        SELECT airport, airline, sum(n_flights)::BIGINT AS n, sum(n_flights * avg_delay) AS minutes
        FROM flights WHERE airport IS NOT NULL AND airline IS NOT NULL AND {_HAS_VALID_DELAY} GROUP BY ALL)
    SELECT p.airport, p.airline, p.n AS n_flights,
        p.n / (p.n + coalesce(sum(o.n), 0)) AS flight_share,
        any_value(p.minutes) / p.n AS own_delay, sum(o.minutes) / sum(o.n) AS others_delay
    FROM pairs p LEFT JOIN pairs o ON o.airport = p.airport AND o.airline <> p.airline
    GROUP BY p.airport, p.airline, p.n"""

# Pricing

_QUARTILES_CTE = f"""
    paid AS (
        SELECT *, row_number() OVER (PARTITION BY category ORDER BY price) AS place,
            count(*) OVER (PARTITION BY category) AS n
        FROM {sql.pricing_listings()} WHERE type = 'Paid'),
    quartiles AS (
        SELECT category, count(*) AS paid_apps, min(price) AS min_price,
            max(price) FILTER (place = ceil(n / 4)) AS q1_price,
            max(price) FILTER (place = ceil(n / 2)) AS median_price,
            max(price) FILTER (place = ceil(3 * n / 4)) AS q3_price, max(price) AS max_price
        FROM paid GROUP BY category)"""

CATEGORY_PRICING_DISTINCT_APPS = f"""
    SELECT category, {sql.pricing_aggregates()}, sum(n - 1)::BIGINT AS surplus_rows
    FROM (
        SELECT category, app, max(paid_price) AS paid_price, count(*) AS n
        FROM {sql.pricing_listings()} GROUP BY ALL)
    GROUP BY category"""

PRICING_CUBE = f"""
    SELECT ['both', 'category', 'content_rating', 'total'][grouping(category, content_rating) + 1]
            AS grouped_by,
        coalesce(category, 'ALL') AS category, coalesce(content_rating, 'ALL') AS content_rating,
        {sql.pricing_aggregates()}
    FROM {sql.pricing_listings()} GROUP BY CUBE (category, content_rating) HAVING count(*) > 0"""

GENRE_PRICING = f"""
    WITH tagged AS (
        SELECT paid_price, unnest(list_distinct(
            list_transform(string_split(genres, ';'), lambda g: {sql.trim("g")}))) AS genre
        FROM {sql.pricing_listings()})
    SELECT genre, {sql.pricing_aggregates()} FROM tagged WHERE genre <> '' GROUP BY genre"""

PAID_PRICE_QUARTILES = f"WITH {_QUARTILES_CTE} SELECT * FROM quartiles"

PAID_PRICE_OUTLIERS = f"""
    WITH {_QUARTILES_CTE},
    fenced AS (
        SELECT category, app, price, q3_price + 3 * (q3_price::DECIMAL(28,2) - q1_price) AS fence
        FROM paid JOIN quartiles USING (category)),
    ordinary AS (
        SELECT category, {sql.mean("sum(price)", "count(*)")} AS avg_without_outliers
        FROM fenced WHERE price <= fence GROUP BY category)
    SELECT category, app, price, count(*) AS listings, fence::DECIMAL(18,2) AS fence,
        avg_without_outliers
    FROM fenced JOIN ordinary USING (category) WHERE price > fence GROUP BY ALL"""

CATEGORY_REVENUE_LEADERS = f"""
    WITH sold AS (
        SELECT category, app, price::DECIMAL(38,2) * try_cast(
            regexp_extract(translate(installs, ',+', ''), '^[0-9]{{1,12}}$') AS BIGINT) AS revenue
        FROM {sql.pricing_listings()} WHERE type = 'Paid')
    SELECT category, (row_number() OVER (PARTITION BY category ORDER BY revenue DESC, app))::INT
            AS place,
        app, revenue,
        revenue / nullif(sum(revenue) OVER (PARTITION BY category), 0) AS revenue_share
    FROM (SELECT category, app, max(revenue) AS revenue FROM sold GROUP BY ALL)
    WHERE revenue IS NOT NULL QUALIFY place <= 5"""

# Well-liked report and app sentiment

PICK_APP_CATEGORY = f"""
    SELECT app, min(category) FILTER (fits) AS category,
        count(DISTINCT category) FILTER (fits) AS n_categories,
        count(*) FILTER (fits) AS eligible_rows, count(*) FILTER (NOT fits) AS other_rows
    FROM (SELECT *, content_rating = 'Everyone' AND category <> '' AS fits FROM {sql.listings()})
    GROUP BY app HAVING bool_or(fits)"""

APP_SENTIMENT_VERDICTS = f"""
    WITH listed AS {sql.listings()},
    named AS (SELECT app FROM listed UNION SELECT app FROM {sql.scored()})
    SELECT app, category, coalesce(n, 0) AS valid_reviews, {sql.mean()} AS avg_polarity, CASE
        WHEN app NOT IN (SELECT app FROM listed) THEN 'unlisted'
        WHEN app NOT IN (SELECT app FROM listed WHERE content_rating = 'Everyone')
            THEN 'not_everyone'
        WHEN category IS NULL THEN 'no_category'
        WHEN coalesce(n, 0) < 50 THEN 'too_few_reviews'
        WHEN total < 0.3 * n THEN 'low_polarity'
        ELSE 'qualifies' END AS verdict
    FROM named LEFT JOIN {sql.eligible_apps()} USING (app) LEFT JOIN {sql.totals()} USING (app)"""

SENTIMENT_THRESHOLD_SWEEP = f"""
    WITH members AS (
        SELECT content_rating, app, bool_or(category <> '') AS has_category
        FROM {sql.listings()} GROUP BY ALL),
    tried AS (
        SELECT *, has_category AND n >= min_reviews AND total >= min_polarity * n AS passes
        FROM members LEFT JOIN {sql.totals()} USING (app),
            unnest([10, 25, 50, 100, 200]) AS r(min_reviews),
            unnest([0.0, 0.1, 0.2, 0.3, 0.4, 0.5]) AS p(min_polarity))
    SELECT content_rating, min_reviews, min_polarity, count(*) FILTER (passes) AS n_apps,
        sum(if(passes, n, 0))::BIGINT AS valid_reviews
    FROM tried GROUP BY ALL"""

SENTIMENT_RULE_DISAGREEMENTS = f"""
    WITH labelled AS (SELECT * FROM app_reviews WHERE sentiment IS DISTINCT FROM 'nan'),
    outcomes AS (
        SELECT app, s.n AS score_reviews, {sql.mean("s.total", "s.n")} AS score_mean,
            s.n >= 50 AND s.total >= 0.3 * s.n AS score_passes,
            coalesce(l.n, 0) AS label_reviews, {sql.mean("l.total", "l.n")} AS label_mean,
            label_reviews >= 50 AND label_mean >= 0.3 AS label_passes
        FROM {sql.eligible_apps()} JOIN {sql.totals()} s USING (app)
            LEFT JOIN {sql.totals("labelled")} l USING (app))
    SELECT * FROM outcomes
    WHERE score_passes <> label_passes
        OR score_passes AND (score_reviews <> label_reviews OR score_mean <> label_mean)"""

APP_SENTIMENT_WITHOUT_REPEATS = f"""
    WITH once AS (SELECT DISTINCT * REPLACE ({sql.key("app")} AS app) FROM app_reviews)
    SELECT report.*, n - valid_reviews AS repeats_removed
    FROM {sql.well_liked_report(review_source="once")} report JOIN {sql.totals()} USING (app)"""

APP_POLARITY_CONFIDENCE = f"""
    SELECT app, count(*) AS valid_reviews, {sql.AVG_POLARITY},
        avg(polarity) - 1.96 * stddev_samp(polarity) / sqrt(count(*)) AS lower_bound,
        avg(polarity) + 1.96 * stddev_samp(polarity) / sqrt(count(*)) AS upper_bound
    FROM {sql.valid_reviews()} GROUP BY app HAVING count(*) >= 50"""

APP_REVIEW_STATS = f"""
    SELECT app, count(*) AS all_reviews, count(polarity) AS valid_reviews,
        coalesce(sum(polarity), 0) AS total_polarity, {sql.AVG_POLARITY}
    FROM {sql.scored()} GROUP BY app"""

CATEGORY_SCORECARD = f"""
    SELECT category, coalesce(free_apps, 0) AS free_apps, coalesce(paid_apps, 0) AS paid_apps,
        coalesce(avg_paid_price, 0) AS avg_paid_price, count(app) AS well_liked_apps
    FROM (SELECT DISTINCT category FROM {sql.listings()})
        LEFT JOIN {sql.category_pricing()} USING (category)
        LEFT JOIN {sql.well_liked_report()} USING (category)
    GROUP BY ALL"""

SENTIMENT_BY_AUDIENCE_AND_PRICING = f"""
    WITH members AS (
        SELECT DISTINCT app, content_rating, if(type = 'Paid', 'Paid', 'Free') AS pricing
        FROM {sql.listings()})
    SELECT content_rating, pricing, count(DISTINCT app) AS n_apps,
        count(DISTINCT app) FILTER (polarity IS NOT NULL) AS reviewed_apps,
        count(polarity) AS valid_reviews, {sql.AVG_POLARITY}
    FROM members LEFT JOIN {sql.valid_reviews()} USING (app) GROUP BY content_rating, pricing"""

TOP_APPS_PER_CATEGORY = f"""
    WITH contenders AS (
        SELECT category, app, n AS valid_reviews, {sql.mean()} AS avg_polarity
        FROM {sql.totals()} JOIN {sql.categories()} USING (app) WHERE n >= 50)
    SELECT category, (row_number() OVER (
            PARTITION BY category ORDER BY avg_polarity DESC, valid_reviews DESC, app))::INT
        AS place, app, valid_reviews, avg_polarity
    FROM contenders QUALIFY place <= 10"""

RATING_POLARITY_CORRELATION = f"""
    WITH rated AS (SELECT app, max({sql.stars()}) AS stars FROM {sql.listings()} GROUP BY app),
    liked AS (SELECT app, {sql.mean()} AS polarity FROM {sql.totals()})
    SELECT category, count(*) AS n_apps, avg(stars) AS avg_rating,
        if(count(DISTINCT stars) > 1 AND count(DISTINCT polarity) > 1, corr(stars, polarity), NULL)
            AS correlation
    FROM rated JOIN liked USING (app) JOIN {sql.categories()} USING (app)
    WHERE stars IS NOT NULL GROUP BY category"""

REVIEWS_WITH_LISTING_AS_OF = f"""
    SELECT review_id, r.app,
        CASE delisted WHEN true THEN 'delisted' WHEN false THEN 'listed' ELSE 'unknown' END
            AS status,
        update_id, if(delisted, NULL, current_ver) AS current_ver,
        if(delisted, NULL, price) AS price
    FROM {sql.scored(sql.DEDUPLICATED_FEED)} r
        LEFT JOIN {sql.listings(sql.DEDUPLICATED_UPDATES)} u ON u.app = r.app AND crawled_at <= posted_at
    QUALIFY row_number() OVER (
        PARTITION BY review_id ORDER BY crawled_at DESC, update_id DESC) = 1"""


def _most_voted(condition: str) -> str:
    """Return a subquery for each app's most-voted listing among those matching ``condition``."""
    tiebreakers = ", ".join(f"{name} NULLS FIRST" for name in LISTING_COLUMNS[1:])
    return f"""(
        SELECT * FROM apps WHERE {condition}
        QUALIFY 1 = row_number() OVER (PARTITION BY {sql.key("app")} ORDER BY
            if(regexp_full_match(reviews, '[0-9]{{1,18}}'), reviews::BIGINT, -1) DESC, {tiebreakers}))"""


VERSION_RECEPTION = f"""
    WITH loaded AS (
        SELECT app, current_ver AS first_ver
        FROM {sql.listings(_most_voted("current_ver IS NOT NULL"))}),
    versioned AS (
        SELECT review_id, if(status = 'unknown', first_ver, current_ver) AS current_ver
        FROM ({REVIEWS_WITH_LISTING_AS_OF}) LEFT JOIN loaded USING (app))
    SELECT app, current_ver, min(posted_at) AS first_posted_at, count(*) AS valid_reviews,
        count(*) FILTER (polarity < 0) AS negative_reviews, {sql.AVG_POLARITY}
    FROM versioned JOIN {sql.valid_reviews(sql.DEDUPLICATED_FEED)} USING (review_id)
    WHERE current_ver IS NOT NULL AND posted_at IS NOT NULL GROUP BY app, current_ver"""

_HAS_PRICE = f"{sql.key('type')} <> 'Paid' OR {sql.price()} IS NOT NULL"

PRICE_CHANGES = f"""
    WITH visits AS (
        SELECT app, crawled_at, if(delisted, NULL, if(type = 'Paid', price, 0)) AS new_price
        FROM {sql.listings("app_updates")} WHERE delisted OR new_price IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY app, crawled_at ORDER BY update_id DESC) = 1
        UNION ALL
        SELECT app, NULL, coalesce(paid_price, 0) FROM {sql.pricing_listings(_most_voted(_HAS_PRICE))})
    SELECT app, crawled_at AS changed_at,
        lag(new_price) OVER (PARTITION BY app ORDER BY crawled_at NULLS FIRST) AS old_price,
        new_price
    FROM visits QUALIFY old_price <> new_price"""

# Data quality

COLUMN_PROFILE = f"""
    WITH cells AS (
        SELECT 'apps' AS table_name, 1 AS cell, *
        FROM apps UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
        UNION ALL
        SELECT 'app_reviews', 1, *
        FROM app_reviews UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))))
    SELECT table_name, column_name, count(cell) AS total_rows,
        count(cell) - count(value) AS null_values,
        count(*) FILTER (value IN ('nan', 'NaN')) AS nan_values,
        count(*) FILTER (value <> {sql.trim("value")}) AS padded_values,
        count(DISTINCT value) AS distinct_values, max(length(value)) AS max_length
    FROM information_schema.columns LEFT JOIN cells USING (table_name, column_name)
    WHERE table_name IN ('apps', 'app_reviews') GROUP BY ALL"""

REVIEW_LABEL_CONSISTENCY = f"""
    WITH signed AS (
        SELECT app, coalesce(sentiment, '') AS label,
            coalesce(['negative', 'zero', 'positive'][sign(polarity) + 2], 'invalid')
                AS polarity_sign
        FROM {sql.scored()})
    SELECT label, polarity_sign, count(*) AS n_reviews, count(DISTINCT app) AS n_apps,
        (label, polarity_sign) IN (('Positive', 'positive'), ('Negative', 'negative'),
            ('Neutral', 'zero'), ('nan', 'invalid')) AS agrees
    FROM signed GROUP BY label, polarity_sign"""

# Enumerate single-character edits because DuckDB's edit distance counts bytes, not code points.
ORPHAN_NAME_MATCHES = f"""
    WITH names AS (
        SELECT app, translate(app, '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS name,
            bool_or(listed) AS listed, count(*) AS n_reviews
        FROM (
            SELECT app, true AS listed FROM {sql.listings()}
            UNION ALL SELECT app, false FROM {sql.scored()})
        WHERE app <> '' GROUP BY app),
    cuts AS (
        SELECT *, left(name, i - 1) || substr(name, i + 1) AS rest
        FROM (SELECT *, unnest(generate_series(1, length(name))) AS i FROM names)),
    near AS (
        SELECT o.app, l.app AS matched_app, l.listed, 0 AS distance
        FROM names o JOIN names l USING (name)
        UNION SELECT o.app, l.app, l.listed, 1 FROM cuts o JOIN cuts l USING (i, rest)
        UNION SELECT o.app, l.app, l.listed, 1 FROM cuts o JOIN names l ON o.rest = l.name
        UNION SELECT o.app, l.app, l.listed, 1 FROM names o JOIN cuts l ON o.name = l.rest)
    SELECT names.app, n_reviews, matched_app, distance
    FROM names LEFT JOIN near ON near.app = names.app AND near.listed WHERE NOT names.listed
    QUALIFY row_number() OVER (PARTITION BY names.app ORDER BY distance, matched_app) = 1"""

APP_SENTIMENT_WITH_MATCHED_NAMES = f"""
    WITH repaired AS (
        SELECT coalesce(matched_app, app) AS app, sentiment_polarity
        FROM {sql.scored()} LEFT JOIN ({ORPHAN_NAME_MATCHES}) USING (app))
    SELECT report.*, valid_reviews - coalesce(n, 0) AS recovered_reviews
    FROM {sql.well_liked_report(review_source="repaired")} report LEFT JOIN {sql.totals()} USING (app)"""

# Review text analysis

_TERMS = r"""unnest(list_distinct(list_transform(
    regexp_extract_all(nullif(translated_review, 'nan'), '\p{L}+'), lambda w: lower(w)))) AS term"""

APP_REVIEW_HIGHLIGHTS = f"""
    SELECT app, count(*) AS n_reviews,
        first(text ORDER BY polarity DESC, length(text) DESC, text) AS best_text,
        max(polarity) AS best_polarity,
        first(text ORDER BY polarity, length(text) DESC, text) AS worst_text,
        min(polarity) AS worst_polarity
    FROM (SELECT *, {sql.trim("translated_review")} AS text FROM {sql.valid_reviews()})
    WHERE text NOT IN ('', 'nan') GROUP BY app"""

REVIEW_TERM_POLARITY = f"""
    SELECT term, count(*) AS n_reviews, count(DISTINCT app) AS n_apps, {sql.AVG_POLARITY}
    FROM (SELECT app, polarity, {_TERMS} FROM {sql.valid_reviews()})
    GROUP BY term HAVING count(*) >= 50"""

APP_COMPLAINT_TERMS = f"""
    WITH complaints AS (SELECT * FROM {sql.valid_reviews()} WHERE polarity < 0),
    weighed AS (
        SELECT app, term, count(*) AS n_reviews, count(*) * ln(
            (SELECT count(DISTINCT app) FROM complaints)
            / count(*) OVER (PARTITION BY term)) AS score
        FROM (SELECT app, {_TERMS} FROM complaints) GROUP BY app, term)
    SELECT app,
        (row_number() OVER (PARTITION BY app ORDER BY round(score, 6) DESC, term))::INT AS place,
        term, n_reviews, score
    FROM weighed WHERE app IN (SELECT app FROM complaints GROUP BY app HAVING count(*) >= 10)
    QUALIFY place <= 5"""

COPIED_REVIEW_GROUPS = f"""
    WITH RECURSIVE postings AS (
        SELECT DISTINCT app, {sql.trim("translated_review")} AS text FROM {sql.scored()}
        WHERE app <> '' AND length(text) >= 200),
    links AS (
        SELECT DISTINCT a.app, b.app AS other
        FROM postings a JOIN postings b USING (text) WHERE a.app <> b.app),
    reach AS (
        SELECT * FROM links
        UNION SELECT reach.app, links.other FROM reach JOIN links ON links.app = reach.other)
    SELECT app, min(other) AS group_app, count(*) AS group_size FROM reach GROUP BY app"""

# Individual steps of the pricing and well-liked reports

_TOTALS = "app, n AS valid_reviews, total AS total_polarity"

DROP_HEADERS = f"SELECT * FROM store_lines WHERE line NOT IN {sql.HEADERS}"

DROP_MALFORMED = f"""
    WITH {sql.raw_record_ctes()}
    SELECT * EXCLUDE (fields) FROM classified WHERE kind IN ('listing', 'review')"""

PROJECT_COLUMNS = f"""
    WITH {sql.raw_record_ctes()}
    SELECT 'listing' AS kind, app, category, type, price, content_rating FROM raw_listings
    UNION ALL BY NAME
    SELECT 'review' AS kind, app, sentiment, sentiment_polarity FROM raw_reviews"""

TRIM_KEYS = f"SELECT app, category, type FROM {sql.listings()}"

CLEAN_PRICE = f"""
    SELECT *, {sql.price("price_text")} AS price
    FROM (SELECT price AS price_text, count(*) AS listings FROM apps GROUP BY price)"""

CLASSIFY_PRICING = f"""
    SELECT app, category, type <> 'Paid' AS is_free, if(type = 'Paid', price, NULL) AS paid_price
    FROM {sql.listings()}"""

COUNT_FREE_PAID = f"SELECT category, free_apps, paid_apps FROM {sql.category_pricing()}"

SUM_PAID_PRICE = f"""
    SELECT category, sum(paid_price) AS paid_total FROM {sql.pricing_listings()} GROUP BY category"""

MEAN_PAID_PRICE = f"""
    SELECT category, count(paid_price) AS paid_apps, sum(paid_price) AS paid_total,
        {sql.mean("paid_total", "paid_apps", empty="NULL")} AS avg_paid_price
    FROM {sql.pricing_listings()} GROUP BY category"""

FILL_EMPTY_MEAN = f"SELECT * FROM {sql.category_pricing()}"

FILTER_CONTENT_RATING = "SELECT * FROM apps WHERE content_rating = 'Everyone'"

CAST_POLARITY = f"""
    SELECT sentiment_polarity, count(*) AS n_reviews, polarity FROM {sql.scored()} GROUP BY ALL"""

FILTER_VALID_REVIEWS = f"SELECT app, sentiment, polarity FROM {sql.valid_reviews()}"

COUNT_VALID_REVIEWS = f"SELECT app, n AS valid_reviews FROM {sql.totals()}"

MEAN_POLARITY = f"SELECT {_TOTALS}, total / n AS mean_polarity FROM {sql.totals()}"

ROUND_MEANS = f"SELECT app, {sql.mean()} AS avg_polarity FROM {sql.totals()}"

HAVING_MIN_REVIEWS = f"SELECT {_TOTALS} FROM {sql.totals()} WHERE n >= 50"

HAVING_MIN_POLARITY = f"SELECT {_TOTALS} FROM {sql.totals()} WHERE total >= 0.3 * n"

JOIN_APPS_REVIEWS = f"""
    SELECT {_TOTALS}, category FROM {sql.totals()} JOIN {sql.eligible_apps()} USING (app)"""

QUOTE_KEYS = (
    f"SELECT DISTINCT app, {sql.quoted('app')} AS written_key FROM {sql.listings()}"
)

FORMAT_VALUES = f"""
    SELECT category, {sql.PRICING_VALUE} AS written_value FROM {sql.category_pricing()}"""

ORDER_BY_KEY = f"SELECT *, row_number() OVER (ORDER BY written_key) AS position FROM ({QUOTE_KEYS})"

WRITE_REPORT = f"""
    SELECT app AS report_key, {sql.SENTIMENT_VALUE} AS report_value FROM {sql.well_liked_report()}"""

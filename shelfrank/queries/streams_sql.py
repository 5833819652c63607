"""DuckDB SQL that reproduces the final results of the ``streams`` queries."""

from shelfrank.queries.csv_exchange_sql import PARSED_LINES
from shelfrank.queries.shared_sql import (
    ACTIVE,
    AD_COUNTS,
    AD_EVENTS,
    HAS_PRODUCT,
    LATEST_STORE_DATE,
    REQUESTS,
    recommendations_for_date_sql,
    ranking_sql,
    view_counts,
)

ACTIVE_AD_EVENTS = f"SELECT * FROM ads_views WHERE {ACTIVE}"

UPLOAD_TALLY = f"""
SELECT dataset, date, count(*) AS lines, count(DISTINCT object_key) AS files, max(uploaded_at) AS last_upload
FROM {PARSED_LINES}
WHERE dataset <> 'advertiser_ids' AND date IS NOT NULL
GROUP BY ALL
"""

_DAILY_VIEWS = view_counts("date IS NOT NULL", keys="date, advertiser_id, product_id")

DAILY_LEADERS = f"SELECT * FROM {ranking_sql(_DAILY_VIEWS, 'product_views', keys='date, advertiser_id')}"

PUBLISHED_RANKINGS = f"SELECT * FROM {recommendations_for_date_sql('2023-06-07')}"

SLIDING_CTR = f"""
SELECT advertiser_id, window_end, {AD_COUNTS}, clicks / nullif(impressions, 0) AS ctr
FROM (SELECT *, date + unnest(range(31))::INT AS window_end FROM {AD_EVENTS})
WHERE advertiser_id IS NOT NULL AND date IS NOT NULL
GROUP BY advertiser_id, window_end
"""

CLICKS_WITH_VIEWS = f"""
WITH clicked AS (
    SELECT advertiser_id, product_id, date, count(*) AS clicks
    FROM ads_views
    WHERE {HAS_PRODUCT} AND date IS NOT NULL AND type = 'click'
    GROUP BY ALL
)
SELECT c.*, count(v.date) AS following_views
FROM clicked c LEFT JOIN product_views v
    ON c.advertiser_id = v.advertiser_id AND c.product_id = v.product_id AND v.date BETWEEN c.date AND c.date + 1
GROUP BY ALL
"""

PRODUCT_REGISTRY = f"""
SELECT advertiser_id, product_id, min(date) AS first_seen, max(date) AS last_seen,
    count(DISTINCT date) AS seen_days, count(*) AS product_views
FROM product_views
WHERE {HAS_PRODUCT} AND date IS NOT NULL
GROUP BY ALL
"""

REQUEST_HEALTH = f"""
SELECT date_trunc('hour', requested_at) AS hour_start, endpoint, count(*) AS requests,
    count(*) FILTER (
        endpoint = 'recommendations' AND is_current IS NULL OR endpoint = 'history' AND is_recent IS NULL
    ) AS not_found
FROM {REQUESTS}
    LEFT JOIN (SELECT DISTINCT advertiser_id, model, 1 AS is_current FROM recommendations WHERE date = {LATEST_STORE_DATE})
        USING (advertiser_id, model)
    LEFT JOIN (SELECT DISTINCT advertiser_id, 1 AS is_recent FROM recommendations WHERE date >= {LATEST_STORE_DATE} - 7)
        USING (advertiser_id)
GROUP BY ALL
"""

REQUEST_SESSIONS = f"""
WITH starts AS (
    SELECT *, requested_at - lag(requested_at) OVER advertiser > INTERVAL 30 MINUTES AS is_start
    FROM {REQUESTS}
    WHERE advertiser_id IS NOT NULL
    WINDOW advertiser AS (PARTITION BY advertiser_id ORDER BY requested_at)
)
SELECT advertiser_id, min(requested_at) AS first_at, max(requested_at) AS last_at, count(*) AS requests
FROM (
    SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY advertiser_id ORDER BY requested_at) AS session
    FROM starts
)
GROUP BY advertiser_id, session
"""

"""DuckDB SQL equivalents of the ``lookups`` queries."""

from shelfrank.queries.shared_sql import (
    ACTIVE,
    BOTH_MODELS,
    LATEST_STORE_DATE,
    REQUESTS,
)

LATEST_RECOMMENDATIONS = f"""
SELECT request_id, CASE WHEN date IS NULL THEN 404 ELSE 200 END AS status, product_id, ranking
FROM {REQUESTS} LEFT JOIN (FROM recommendations WHERE date = {LATEST_STORE_DATE}) USING (advertiser_id, model)
WHERE endpoint = 'recommendations'
"""

ALL_HISTORIES = f"""
SELECT advertiser_id, r.date::VARCHAR AS date, product_id, ranking
FROM recommendations r
WHERE r.date >= {LATEST_STORE_DATE} - 7
"""

RECOMMENDATION_HISTORY = f"""
SELECT advertiser_id, CASE WHEN date IS NULL THEN 404 ELSE 200 END AS status, date, product_id, ranking
FROM (SELECT DISTINCT advertiser_id FROM api_requests WHERE endpoint = 'history' AND advertiser_id IS NOT NULL)
    LEFT JOIN ({ALL_HISTORIES}) USING (advertiser_id)
"""

MODEL_OVERLAP = f"""
SELECT date, advertiser_id, count(*) AS qty_product_overlapping
FROM recommendations viewed JOIN recommendations clicked USING (date, advertiser_id, product_id)
WHERE viewed.model = 'top_products' AND clicked.model = 'top_ctr' AND date >= {LATEST_STORE_DATE} - 7
GROUP BY ALL
"""

STORE_STATS = f"""
SELECT 'product_overlapping' AS section, date::VARCHAR AS date, advertiser_id, qty_product_overlapping AS quantity
FROM ({MODEL_OVERLAP})
UNION ALL
SELECT DISTINCT 'available_dates', date::VARCHAR, NULL, NULL FROM recommendations WHERE date IS NOT NULL
UNION ALL
SELECT 'total_advertisers', NULL, NULL, count(DISTINCT advertiser_id) FROM recommendations
"""

RESPONSE_DOCUMENTS = f"""
SELECT advertiser_id, model, r.date::VARCHAR AS date, count(*) AS entries,
    '[' || string_agg(
        json_object('product_id', product_id, 'ranking', ranking), ','
        ORDER BY ranking NULLS LAST, product_id NULLS LAST
    ) || ']' AS body
FROM recommendations r
WHERE r.date = {LATEST_STORE_DATE} AND advertiser_id IS NOT NULL AND model IS NOT NULL
GROUP BY ALL
"""

REPLAY_REQUESTS = f"""
WITH sizes AS (SELECT date, advertiser_id, model, count(*) AS n FROM recommendations GROUP BY ALL),
    served AS (
        SELECT request_id, advertiser_id, model, max(date) AS served_date
        FROM {REQUESTS} LEFT JOIN (SELECT DISTINCT date FROM sizes) ON date + INTERVAL 27 HOURS <= requested_at
        WHERE endpoint = 'recommendations'
        GROUP BY ALL
    )
SELECT request_id, served_date,
    coalesce(max(n) FILTER (date = served_date), 0) AS served_rows,
    CASE WHEN served_rows > 0 THEN 200 ELSE 404 END AS status,
    max(date) AS own_date
FROM served q LEFT JOIN sizes s ON q.advertiser_id = s.advertiser_id AND q.model = s.model AND date <= served_date
GROUP BY request_id, served_date
"""

FALLBACK_RECOMMENDATIONS = f"""
SELECT *, ({LATEST_STORE_DATE} - date)::INT AS days_behind
FROM recommendations
WHERE {ACTIVE} AND {BOTH_MODELS} AND product_id IS NOT NULL AND ranking IS NOT NULL AND date >= {LATEST_STORE_DATE} - 7
QUALIFY date = max(date) OVER (PARTITION BY advertiser_id, model)
"""

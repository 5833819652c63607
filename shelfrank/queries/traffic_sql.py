"""DuckDB SQL equivalents of the ``traffic`` queries."""

from shelfrank.queries.shared_sql import (
    ACTIVE_IN_MAY,
    AD_COUNTS,
    AD_EVENTS,
    ALL_COUNTS,
    EVENTS,
    ranking_sql,
    view_counts,
)

PRODUCT_FUNNEL = f"""
SELECT *, clicks / nullif(impressions, 0) AS ctr,
    product_views / nullif(sum(product_views) OVER (PARTITION BY advertiser_id), 0) AS view_share,
    impressions / nullif(sum(impressions) OVER (PARTITION BY advertiser_id), 0) AS impression_share
FROM (SELECT advertiser_id, product_id, {ALL_COUNTS} FROM {EVENTS} WHERE {ACTIVE_IN_MAY} GROUP BY ALL)
"""

VIEW_CONCENTRATION = f"""
SELECT *, (sum(product_views) OVER (PARTITION BY advertiser_id ORDER BY ranking))::BIGINT AS running_views,
    running_views / sum(product_views) OVER (PARTITION BY advertiser_id) AS running_share
FROM {ranking_sql(view_counts(ACTIVE_IN_MAY), "product_views", None)}
"""

ROLLING_PRODUCT_CTR = f"""
WITH daily AS (SELECT advertiser_id, product_id, date, {AD_COUNTS} FROM {AD_EVENTS} GROUP BY ALL)
SELECT d.*, sum(w.impressions)::BIGINT AS window_impressions, sum(w.clicks)::BIGINT AS window_clicks,
    sum(w.clicks) / nullif(sum(w.impressions), 0) AS window_ctr
FROM daily d JOIN daily w
    ON d.advertiser_id = w.advertiser_id AND d.product_id = w.product_id AND w.date BETWEEN d.date - 30 AND d.date
GROUP BY ALL
"""

CTR_ANOMALIES = f"""
WITH daily AS (SELECT advertiser_id, date, {AD_COUNTS} FROM {AD_EVENTS} GROUP BY ALL),
    based AS (
        SELECT d.*, sum(w.clicks) / nullif(sum(w.impressions), 0) AS base_ctr
        FROM daily d JOIN daily w ON d.advertiser_id = w.advertiser_id AND w.date BETWEEN d.date - 30 AND d.date - 1
        GROUP BY ALL
    )
SELECT *, (clicks - impressions * base_ctr) / sqrt(abs(impressions * base_ctr * (1 - base_ctr))) AS z_score
FROM based
WHERE impressions > 0 AND base_ctr > 0 AND base_ctr < 1 AND abs(z_score) > 3.29
"""

TRAFFIC_ROLLUP = f"""
SELECT ['advertiser_week', 'advertiser', 'week', 'total'][grouping(advertiser_id, week_start) + 1] AS level,
    advertiser_id, week_start, {ALL_COUNTS}, count(DISTINCT product) AS products,
    clicks / nullif(impressions, 0) AS ctr
FROM (
    SELECT *, date_trunc('week', date)::DATE AS week_start, (advertiser_id, product_id) AS product
    FROM {EVENTS}
    WHERE date IS NOT NULL
)
GROUP BY CUBE (advertiser_id, week_start)
HAVING count(*) > 0
"""

LATE_ARRIVAL_PROFILE = """
SELECT advertiser_id, count(*) AS late_rows,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay,
    list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_delay,
    max(delay) AS max_delay,
    count(*) FILTER (delay > 31) AS too_late
FROM (SELECT advertiser_id, (received_at::DATE - date)::INT AS delay FROM late_events)
WHERE advertiser_id IS NOT NULL AND delay IS NOT NULL
GROUP BY advertiser_id
"""

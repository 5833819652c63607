"""DuckDB SQL equivalents of the ``rankings`` queries."""

from shelfrank.queries.shared_sql import (
    ACTIVE,
    ACTIVE_IN_MAY,
    BOTH_MODELS,
    HAS_PRODUCT,
    LATEST_STORE_DATE,
    STORE_COLUMNS,
    click_rates_sql,
    ranking_sql,
    view_counts,
)

TOP_PRODUCTS = f"SELECT *, DATE '2023-05-31' AS date FROM {ranking_sql(view_counts(ACTIVE_IN_MAY), 'product_views')}"

TOP_CTR = f"SELECT *, DATE '2023-05-31' AS date FROM {ranking_sql(click_rates_sql(ACTIVE_IN_MAY), 'ctr')}"

RANKINGS_WITH_METRICS = f"""
SELECT {STORE_COLUMNS}, product_views, impressions, clicks, ctr
FROM (
    SELECT *, 'top_products' AS model FROM ({TOP_PRODUCTS})
    UNION ALL BY NAME
    SELECT *, 'top_ctr' AS model FROM ({TOP_CTR})
)
"""

PRODUCT_CTR = f"SELECT * FROM {click_rates_sql(ACTIVE)}"

BEST_PRODUCT = f"SELECT * EXCLUDE (ranking) FROM {ranking_sql(view_counts(ACTIVE), 'product_views', 1)}"

BEST_CTR = (
    f"SELECT * EXCLUDE (ranking) FROM {ranking_sql(click_rates_sql(ACTIVE), 'ctr', 1)}"
)

TIED_BEST_PRODUCTS = f"""
WITH scores AS (
    SELECT advertiser_id, 'top_product' AS model, product_id, product_views::DOUBLE AS score
    FROM {view_counts(ACTIVE)}
    UNION ALL
    SELECT advertiser_id, 'top_CTR', product_id, ctr FROM {click_rates_sql(ACTIVE)}
)
SELECT *, count(*) OVER (PARTITION BY advertiser_id, model, score) AS tied
FROM scores
QUALIFY score = max(score) OVER (PARTITION BY advertiser_id, model)
"""

MULTI_WINDOW_TOP_PRODUCTS = " UNION ALL ".join(
    f"SELECT {days} AS days, * FROM "
    + ranking_sql(
        view_counts(f"{ACTIVE_IN_MAY} AND date >= DATE '2023-05-31' - {days}"),
        "product_views",
    )
    for days in (0, 7, 30)
)

_GAINS = f"""(
    SELECT advertiser_id, product_id,
        count(*) FILTER (date <= DATE '2023-05-24') AS earlier_views,
        count(*) FILTER (date > DATE '2023-05-24') AS recent_views,
        recent_views - earlier_views AS gain
    FROM product_views
    WHERE {HAS_PRODUCT} AND {ACTIVE_IN_MAY} AND date >= DATE '2023-05-18'
    GROUP BY advertiser_id, product_id
    HAVING gain > 0
)"""

TRENDING_PRODUCTS = f"SELECT * FROM {ranking_sql(_GAINS, 'gain')}"

_WILSON_BOUNDS = f"""(
    SELECT advertiser_id, product_id, impressions, clicks,
        CASE WHEN clicks = 0 THEN 0 ELSE
            (p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n)
        END AS score
    FROM (SELECT *, least(ctr, 1) AS p, impressions AS n, 1.96::DOUBLE AS z FROM {click_rates_sql(ACTIVE_IN_MAY)})
)"""

CONFIDENT_CTR_RANKING = f"SELECT * FROM {ranking_sql(_WILSON_BOUNDS, 'score')}"

_POINTS = f"""(
    SELECT advertiser_id, product_id, sum(21 - best)::BIGINT AS points, count(*) AS models
    FROM (
        SELECT advertiser_id, product_id, model, min(ranking) AS best
        FROM recommendations
        WHERE date = {LATEST_STORE_DATE} AND {BOTH_MODELS} AND {HAS_PRODUCT} AND ranking BETWEEN 1 AND 20
        GROUP BY ALL
    )
    GROUP BY ALL
)"""

BLENDED_RANKING = f"SELECT * FROM {ranking_sql(_POINTS, 'points')}"

"""DuckDB SQL equivalents of the ``evaluation`` queries."""

from shelfrank.queries.shared_sql import (
    ACTIVE,
    AD_COUNTS,
    AD_EVENTS,
    BOTH_MODELS,
    ENTRIES,
    EVENTS,
    HAS_PRODUCT,
    dates,
    recommendations_for_date_sql,
    ranking_sql,
)

RANKING_CHANGES = f"""
WITH entries AS {ENTRIES},
    steps AS (
        SELECT *, lag(date) OVER (PARTITION BY advertiser_id, model ORDER BY date) AS previous_date
        FROM (SELECT DISTINCT date, advertiser_id, model FROM entries)
        QUALIFY previous_date IS NOT NULL
    ),
    present AS (FROM steps NATURAL JOIN entries),
    past AS (
        FROM steps NATURAL JOIN (SELECT * RENAME (date AS previous_date, ranking AS previous_ranking) FROM entries)
    )
SELECT date, advertiser_id, model, product_id, previous_date, previous_ranking, ranking,
    CASE
        WHEN previous_ranking IS NULL THEN 'entered'
        WHEN ranking IS NULL THEN 'left'
        ELSE if(ranking < previous_ranking, 'up', 'down')
    END AS movement
FROM present NATURAL FULL JOIN past
WHERE ranking IS DISTINCT FROM previous_ranking
"""

RANKING_STREAKS = f"""
WITH numbered AS (SELECT *, dense_rank() OVER (ORDER BY date) AS position FROM {ENTRIES}),
    starts AS (
        SELECT *, lag(position) OVER product IS DISTINCT FROM position - 1 AS is_start
        FROM numbered
        WINDOW product AS (PARTITION BY advertiser_id, model, product_id ORDER BY date)
    )
SELECT advertiser_id, model, product_id, min(date) AS first_date, max(date) AS last_date, count(*) AS dates,
    min(ranking) AS best_ranking, max(date) = (SELECT max(date) FROM numbered) AS ongoing
FROM (
    SELECT *, sum(is_start::INT) OVER (PARTITION BY advertiser_id, model, product_id ORDER BY date) AS streak
    FROM starts
)
GROUP BY advertiser_id, model, product_id, streak
"""

MODEL_RANK_CORRELATION = f"""
WITH products AS (
        SELECT date, advertiser_id, v.ranking AS x, c.ranking AS y
        FROM (FROM {ENTRIES} WHERE model = 'top_products') v
            FULL JOIN (FROM {ENTRIES} WHERE model = 'top_ctr') c USING (date, advertiser_id, product_id)
    ),
    overlap AS (
        SELECT date, advertiser_id, count(x::BIGINT + y) AS shared_products, shared_products / count(*) AS jaccard
        FROM products
        GROUP BY date, advertiser_id
        HAVING count(x) > 0 AND count(y) > 0
    ),
    pairs AS (
        SELECT date, advertiser_id, count(*) FILTER (p.y < q.y) AS alike, count(*) FILTER (p.y > q.y) AS opposite
        FROM products p JOIN products q USING (date, advertiser_id)
        WHERE p.x < q.x
        GROUP BY ALL
    )
SELECT overlap.*, coalesce(alike, 0) AS concordant, coalesce(opposite, 0) AS discordant,
    (alike - opposite) / nullif(alike + opposite, 0) AS correlation
FROM overlap LEFT JOIN pairs USING (date, advertiser_id)
"""

NEXT_DAY_HIT_RATE = f"""
WITH entries AS {ENTRIES}
SELECT date, model, count(DISTINCT advertiser_id) AS advertisers,
    count(*) FILTER (type = 'view') AS product_views, count(ranking) FILTER (type = 'view') AS hit_views,
    count(*) FILTER (type = 'click') AS clicks, count(ranking) FILTER (type = 'click') AS hit_clicks,
    hit_views / nullif(product_views, 0) AS view_hit_rate, hit_clicks / nullif(clicks, 0) AS click_hit_rate
FROM (SELECT DISTINCT date, advertiser_id, model FROM entries)
    LEFT JOIN (SELECT * REPLACE (date - 1 AS date) FROM {EVENTS}) USING (date, advertiser_id)
    LEFT JOIN entries USING (date, advertiser_id, model, product_id)
GROUP BY date, model
"""

CTR_BY_PUBLISHED_RANK = f"""
WITH entries AS (SELECT * RENAME (date AS list_date) FROM {ENTRIES} WHERE {BOTH_MODELS}),
    events AS (
        SELECT *, unnest(['top_products', 'top_ctr']) AS model
        FROM {AD_EVENTS}
        WHERE {HAS_PRODUCT} AND date IS NOT NULL
    ),
    matched AS (
        SELECT e.*, list_date
        FROM events e ASOF JOIN (SELECT DISTINCT advertiser_id, model, list_date FROM entries) l
            ON e.advertiser_id = l.advertiser_id AND e.model = l.model AND e.date > l.list_date
    )
SELECT model, ranking, {AD_COUNTS}, clicks / nullif(impressions, 0) AS ctr
FROM matched LEFT JOIN entries USING (advertiser_id, model, list_date, product_id)
GROUP BY model, ranking
"""

BACKTEST_MODELS = f"""
WITH gains AS (
        SELECT advertiser_id, product_id, count(*) AS gain
        FROM ads_views
        WHERE {HAS_PRODUCT} AND type = 'click' AND date BETWEEN DATE '2023-06-01' AND DATE '2023-06-07'
        GROUP BY ALL
    ),
    possible AS (
        SELECT advertiser_id, sum(gain) AS everything, sum(gain / log2(ranking + 1)) FILTER (ranking <= 20) AS ideal
        FROM {ranking_sql("gains", "gain", None)}
        GROUP BY ALL
    )
SELECT advertiser_id, model, coalesce(sum(gain), 0)::BIGINT AS captured_clicks,
    coalesce(max(everything), 0)::BIGINT AS future_clicks,
    coalesce(sum(gain / log2(ranking + 1)), 0) / max(ideal) AS ndcg
FROM {recommendations_for_date_sql("2023-05-31")}
    LEFT JOIN gains USING (advertiser_id, product_id)
    LEFT JOIN possible USING (advertiser_id)
GROUP BY advertiser_id, model
"""

TUNE_WINDOW_LENGTH = f"""
WITH views AS (FROM product_views WHERE {HAS_PRODUCT} AND {ACTIVE}),
    runs AS (SELECT run_date, unnest([0, 7, 14, 30]) AS days FROM {dates("2023-05-24", "2023-05-31")}),
    counts AS (
        SELECT run_date, days, advertiser_id, product_id, count(*) AS n
        FROM runs JOIN views ON date BETWEEN run_date - days AND run_date
        GROUP BY ALL
    ),
    scored AS (
        SELECT days, k, count(date) AS next_views, count(*) FILTER (ranking <= k) AS hits
        FROM (SELECT *, unnest([5, 10, 20]) AS k FROM runs)
            LEFT JOIN views ON date = run_date + 1
            LEFT JOIN {ranking_sql("counts", "n", keys="run_date, days, advertiser_id")}
                USING (run_date, days, advertiser_id, product_id)
        GROUP BY ALL
    )
SELECT *, hits / nullif(next_views, 0) AS hit_rate,
    row_number() OVER (PARTITION BY k ORDER BY hits DESC, days) = 1 AS chosen
FROM scored
"""

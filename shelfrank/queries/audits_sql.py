"""DuckDB SQL equivalents of the ``audits`` queries."""

from string import ascii_lowercase, ascii_uppercase

from shelfrank.queries.shared_sql import (
    BOTH_MODELS,
    ENTRIES,
    EVENTS,
    HAS_PRODUCT,
    LATEST_STORE_DATE,
    recommendations_for_date_sql,
)

LOG_QUALITY_PROFILE = """
SELECT dataset, advertiser_id, count(*) AS row_count,
    count(*) - count(product_id) AS null_products,
    count(*) - count(date) AS null_dates,
    count(*) FILTER (date > current_date) AS future_dates,
    count(*) FILTER (dataset = 'ads_views' AND coalesce(type, '') NOT IN ('impression', 'click')) AS other_types,
    count(*) FILTER (NOT regexp_full_match(product_id, '[a-z0-9]{6}')) AS odd_products,
    count(*) FILTER (length(product_id) > 255) AS long_products
FROM (
    SELECT 'product_views' AS dataset, * FROM product_views
    UNION ALL BY NAME
    SELECT 'ads_views' AS dataset, * FROM ads_views
)
GROUP BY ALL
"""

_NORMALIZED_ADVERTISER_ID = (
    f"translate(trim(advertiser_id, ' '), '{ascii_lowercase}', '{ascii_uppercase}')"
)

ACTIVE_LIST_AUDIT = f"""
WITH counts AS (
    SELECT advertiser_id,
        coalesce(l.n, 0) AS times_listed, coalesce(v.n, 0) AS view_rows, coalesce(a.n, 0) AS ad_rows
    FROM (SELECT advertiser_id, count(*) AS n FROM advertiser_ids GROUP BY ALL) l
        FULL JOIN (SELECT advertiser_id, count(*) AS n FROM product_views GROUP BY ALL) v USING (advertiser_id)
        FULL JOIN (SELECT advertiser_id, count(*) AS n FROM ads_views GROUP BY ALL) a USING (advertiser_id)
)
SELECT *, times_listed * (view_rows + ad_rows) AS joined_rows,
    CASE
        WHEN times_listed > 0 THEN if(view_rows + ad_rows > 0, 'active', 'silent')
        WHEN {_NORMALIZED_ADVERTISER_ID} IN (SELECT {_NORMALIZED_ADVERTISER_ID} FROM advertiser_ids) THEN 'misspelt'
        ELSE 'inactive'
    END AS status
FROM counts
WHERE advertiser_id IS NOT NULL
"""

STORE_INTEGRITY_AUDIT = f"""
SELECT date, advertiser_id, model, count(*) AS row_count,
    CASE
        WHEN least(count(date), count(advertiser_id), count(model), count(product_id), count(ranking)) < row_count
            THEN 'null_value'
        WHEN NOT {BOTH_MODELS} THEN 'unknown_model'
        WHEN count(DISTINCT product_id) < row_count THEN 'repeated_product'
        WHEN list(ranking ORDER BY ranking) <> generate_series(1, row_count) THEN 'bad_ranks'
        WHEN row_count > 20 THEN 'too_long'
    END AS problem
FROM recommendations
GROUP BY date, advertiser_id, model
HAVING problem IS NOT NULL
"""

STALE_ADVERTISERS = f"""
SELECT advertiser_id, model, max(date) AS last_date, ({LATEST_STORE_DATE} - max(date))::INT AS days_behind
FROM (SELECT DISTINCT advertiser_id, unnest(['top_products', 'top_ctr']) AS model FROM advertiser_ids)
    LEFT JOIN recommendations USING (advertiser_id, model)
WHERE advertiser_id IS NOT NULL
GROUP BY advertiser_id, model
HAVING count(*) FILTER (date = {LATEST_STORE_DATE}) = 0
"""

RECONCILE_STORE_WITH_LOGS = f"""
WITH s AS (FROM {ENTRIES} WHERE date = DATE '2023-05-31'), f AS {recommendations_for_date_sql("2023-05-31")}
SELECT advertiser_id, model, count(s.ranking) AS stored_products, count(f.ranking) AS fresh_products,
    count(*) FILTER (s.ranking IS NOT NULL AND f.ranking IS NOT NULL) AS shared_products,
    count(*) FILTER (s.ranking = f.ranking) AS same_rank
FROM s FULL JOIN f USING (advertiser_id, model, product_id)
GROUP BY ALL
"""

CATALOG_COVERAGE = f"""
WITH logged AS (
        SELECT advertiser_id, product_id, 1 AS in_logs FROM product_views
        UNION SELECT advertiser_id, product_id, 1 FROM ads_views
    ),
    stored AS (SELECT DISTINCT advertiser_id, product_id, 1 AS in_store FROM recommendations)
SELECT advertiser_id, count(in_logs) AS catalog_products, count(in_logs + in_store) AS recommended_products,
    count(*) - count(in_logs) AS unknown_products,
    recommended_products / nullif(catalog_products, 0) AS coverage
FROM logged FULL JOIN stored USING (advertiser_id, product_id)
WHERE {HAS_PRODUCT}
GROUP BY advertiser_id
"""

RETIRED_RECOMMENDATIONS = f"""
SELECT r.date, r.advertiser_id, r.product_id, ranking, model, max(e.date) AS last_event
FROM {ENTRIES} r LEFT JOIN {EVENTS} e
    ON e.advertiser_id = r.advertiser_id AND e.product_id = r.product_id AND e.date <= DATE '2023-06-07'
WHERE r.date = {LATEST_STORE_DATE}
GROUP BY r.date, r.advertiser_id, r.product_id, ranking, model
HAVING count(*) FILTER (e.date >= DATE '2023-06-07' - 7) = 0
"""

REPAIRED_LISTS = f"""
WITH broken AS (
    SELECT *, CASE model WHEN 'top_product' THEN 'top_products' WHEN 'top_CTR' THEN 'top_ctr' ELSE model END AS label
    FROM ({STORE_INTEGRITY_AUDIT})
), renumbered AS (
    SELECT *, row_number() OVER (PARTITION BY date, advertiser_id, model ORDER BY ranking, product_id) AS place
    FROM {ENTRIES}
    QUALIFY place <= 20
), judged AS (
    SELECT b.*, CASE
        WHEN b.date IS NULL OR b.advertiser_id IS NULL OR b.model IS NULL THEN 'no_key'
        WHEN label NOT IN ('top_products', 'top_ctr') THEN 'unknown_model'
        WHEN label <> b.model AND EXISTS (
            FROM recommendations r WHERE r.date = b.date AND r.advertiser_id = b.advertiser_id AND r.model = label
        ) THEN 'label_taken'
        WHEN place IS NULL THEN 'no_usable_row'
        WHEN label <> b.model THEN 'relabelled'
        ELSE 'repaired'
    END AS outcome
    FROM broken b LEFT JOIN (FROM renumbered WHERE place = 1) USING (date, advertiser_id, model)
)
SELECT j.date, j.advertiser_id, product_id, place::INT AS ranking, if(place IS NULL, j.model, label) AS model,
    j.model AS stored_model, outcome
FROM judged j LEFT JOIN renumbered r
    ON j.date = r.date AND j.advertiser_id = r.advertiser_id AND j.model = r.model
        AND outcome IN ('repaired', 'relabelled')
"""

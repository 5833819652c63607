"""DuckDB SQL equivalents of the ``publishing`` queries."""

from shelfrank.queries.shared_sql import ACTIVE, FITS_DATABASE, LATEST_STORE_DATE
from shelfrank.queries.store_steps_sql import NEW_STAGED_ROWS, UNSTAGED_DATES

CHECK_STAGED_BATCH = """
WITH stored AS (FROM recommendations WHERE date IN (SELECT date FROM staging_recommendations)),
    sides AS (
        SELECT *, 'stored' AS side FROM stored
        UNION ALL SELECT *, 'staged' FROM staging_recommendations
        UNION ALL SELECT *, 'kept' FROM (FROM stored INTERSECT ALL FROM staging_recommendations)
    )
SELECT date, advertiser_id, model,
    count(*) FILTER (side = 'stored') AS stored_rows,
    count(*) FILTER (side = 'staged') AS staged_rows,
    count(*) FILTER (side = 'kept') AS kept_rows,
    CASE
        WHEN stored_rows = 0 THEN 'new'
        WHEN staged_rows = 0 THEN 'lost'
        WHEN stored_rows = staged_rows AND staged_rows = kept_rows THEN 'same'
        ELSE 'changed'
    END AS effect
FROM sides
GROUP BY date, advertiser_id, model
"""

PUBLISH_STAGED_BATCH = (
    f"{UNSTAGED_DATES} UNION ALL SELECT * FROM staging_recommendations"
)

INSERT_NEW_RECOMMENDATIONS = (
    f"SELECT * FROM recommendations UNION ALL {NEW_STAGED_ROWS}"
)

UPSERT_STAGED_LISTS = """
SELECT * FROM recommendations ANTI JOIN staging_recommendations USING (date, advertiser_id, model)
UNION ALL
SELECT date, advertiser_id, product_id, min(ranking), model FROM staging_recommendations GROUP BY ALL
"""

OVERLAPPING_PUBLISHES = f"""
SELECT date, count(*) FILTER (is_old) AS rows_before, count(*) FILTER (NOT is_old) AS rows_after, 0 AS mixed_reads,
    (SELECT count(DISTINCT date) FROM staging_recommendations)::INTEGER AS reads
FROM (SELECT date, true AS is_old FROM recommendations UNION ALL SELECT date, false FROM ({PUBLISH_STAGED_BATCH}))
GROUP BY date
"""

PUBLISH_TO_DATABASE = f"""
WITH batch AS (FROM staging_recommendations WHERE {FITS_DATABASE})
SELECT date, advertiser_id, model,
    count(*) AS row_count, count(DISTINCT product_id) AS products, sum(ranking)::BIGINT AS ranking_sum
FROM (
    FROM recommendations ANTI JOIN (SELECT DISTINCT date FROM batch) USING (date) WHERE {FITS_DATABASE}
    UNION ALL FROM batch
)
GROUP BY ALL
"""

PURGE_STORE = f"""
SELECT *, CASE WHEN date >= {LATEST_STORE_DATE} - 7 THEN 'store' ELSE 'archive' END AS place
FROM recommendations
WHERE {ACTIVE}
"""

ROLLBACK_PUBLISH = """
WITH later AS (FROM staging_recommendations WHERE date > (SELECT min(date) FROM staging_recommendations))
FROM recommendations ANTI JOIN later USING (date)
UNION ALL
FROM later
"""

PUBLISH_FROM_SEPARATE_RUNS = f"""
WITH batch AS (FROM staging_recommendations WHERE {FITS_DATABASE}),
    published AS (SELECT unnest(if(date = (SELECT min(date) FROM batch), [3], [2, 3])) AS step, * FROM batch),
    stored AS (SELECT unnest([1, 2, 3]) AS step, * FROM recommendations WHERE {FITS_DATABASE})
SELECT unnest(['files', 'database']) AS target, step, date, model, count(*) AS row_count,
    count(DISTINCT advertiser_id) AS advertisers, sum(ranking)::BIGINT AS ranking_sum
FROM (FROM stored ANTI JOIN published USING (step, date) UNION ALL FROM published)
GROUP BY step, date, model
"""

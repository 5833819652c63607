"""DuckDB SQL equivalents of the ``runs`` queries."""

from shelfrank.queries.csv_exchange_sql import PARSED_LINES
from shelfrank.queries.rankings_sql import BEST_CTR, BEST_PRODUCT
from shelfrank.queries.shared_sql import (
    ACTIVE,
    dates,
    lists,
    recommendations_for_date_sql,
)

DAILY_RECOMMENDATIONS = f"""
WITH fresh AS {recommendations_for_date_sql("2023-05-31")}
SELECT * FROM recommendations ANTI JOIN (SELECT DISTINCT date FROM fresh) USING (date)
UNION ALL
SELECT * FROM fresh
"""

FIRST_DAILY_RUN = f"SELECT * FROM {recommendations_for_date_sql('2023-05-05')}"

INCREMENTAL_DAILY_RUN = f"SELECT * FROM {recommendations_for_date_sql('2023-05-31')}"

DAILY_RUN_FROM_CSV = f"""
WITH good AS (SELECT * FROM {PARSED_LINES} WHERE status = 'ok'),
    views AS (SELECT * FROM good WHERE dataset = 'product_views'),
    ads AS (SELECT * FROM good WHERE dataset = 'ads_views'),
    listed AS (SELECT advertiser_id FROM good WHERE dataset = 'advertiser_ids')
SELECT * FROM {lists(dates("2023-05-31", "2023-05-31"), "views", "ads", "advertiser_id IN (FROM listed)")}
"""

DAILY_RUN_RESUMED = f"SELECT * FROM {recommendations_for_date_sql('2023-06-01')}"

FILTER_ACTIVE_LOGS = f"""
SELECT 'ads_views' AS dataset, advertiser_id, product_id, type, date FROM ads_views WHERE {ACTIVE}
UNION ALL
SELECT 'product_views', advertiser_id, product_id, NULL, date FROM product_views WHERE {ACTIVE}
"""

BACKFILL_RECOMMENDATIONS = f"SELECT * FROM {lists(dates('2023-05-05', '2023-05-31'))}"

CATCH_UP_MISSING_DATES = f"""
WITH missing AS (SELECT run_date FROM {dates("2023-05-05", "2023-06-02")} EXCEPT SELECT date FROM recommendations)
SELECT * FROM {lists("missing")}
"""

REPUBLISH_AFTER_LATE_EVENTS = f"""
WITH run_dates AS {dates("2023-05-24", "2023-05-31")},
    views AS (FROM product_views UNION ALL BY NAME FROM late_events WHERE type = 'view'),
    ads AS (FROM ads_views UNION ALL BY NAME FROM late_events),
    o AS {lists("run_dates")},
    n AS {lists("run_dates", "views", "ads")}
SELECT date, advertiser_id, model, ranking, o.product_id AS old_product_id, n.product_id AS new_product_id
FROM o FULL JOIN n USING (date, advertiser_id, model, ranking)
WHERE o.product_id IS DISTINCT FROM n.product_id
"""

BEST_SNAPSHOT = f"""
SELECT advertiser_id, product_id, 'top_product' AS model FROM ({BEST_PRODUCT})
UNION ALL
SELECT advertiser_id, product_id, 'top_CTR' FROM ({BEST_CTR})
"""

APPEND_BEST_PICKS = f"""
SELECT * FROM best_picks
UNION ALL
SELECT advertiser_id, product_id, 'top_product' FROM ({BEST_PRODUCT}) ANTI JOIN best_picks USING (advertiser_id)
"""

"""DuckDB SQL equivalents of the ``store_steps`` queries."""

from shelfrank.queries.lookups_sql import ALL_HISTORIES
from shelfrank.queries.shared_sql import BOTH_MODELS, ENTRIES, LATEST_STORE_DATE

NEW_STAGED_ROWS = """
SELECT * FROM staging_recommendations ANTI JOIN recommendations USING (date, advertiser_id, product_id, model)
"""

UNSTAGED_DATES = """
SELECT * FROM recommendations ANTI JOIN (SELECT DISTINCT date FROM staging_recommendations) USING (date)
"""

LATEST_DATE = f"SELECT {LATEST_STORE_DATE} AS latest_date"

LATEST_ROWS = f"SELECT * FROM recommendations WHERE date = {LATEST_STORE_DATE}"

RECENT_ROWS = f"SELECT * FROM recommendations WHERE date >= {LATEST_STORE_DATE} - 7"

SERVABLE_LISTS = f"SELECT date, advertiser_id, model, count(*) AS row_count FROM ({LATEST_ROWS}) GROUP BY ALL"

RECENT_PRODUCTS_BY_MODEL = f"SELECT model, date, advertiser_id, product_id FROM ({RECENT_ROWS}) WHERE {BOTH_MODELS}"

SHARED_PRODUCTS = """
SELECT date, advertiser_id, product_id, count(*) AS pairs
FROM recommendations viewed JOIN recommendations clicked USING (date, advertiser_id, product_id)
WHERE viewed.model = 'top_products' AND clicked.model = 'top_ctr'
GROUP BY ALL
"""

TOTAL_ADVERTISERS = (
    "SELECT count(DISTINCT advertiser_id) AS total_advertisers FROM recommendations"
)

AVAILABLE_DATES = "SELECT DISTINCT date FROM recommendations WHERE date IS NOT NULL"

ROWS_BY_DAY = "SELECT date, advertiser_id, count(*) AS row_count FROM recommendations GROUP BY ALL"

LIST_WINDOWS = "SELECT DISTINCT date, advertiser_id, model, date - 30 AS window_start FROM recommendations"

ROWS_WITH_TEXT_DATES = (
    "SELECT * REPLACE (strftime(date, '%Y-%m-%d') AS date) FROM recommendations"
)

HISTORY_RECORDS = f"""
SELECT advertiser_id, json_object('date', date, 'product_id', product_id, 'ranking', ranking)::VARCHAR AS record
FROM ({ALL_HISTORIES})
"""

LIST_CALENDARS = f"""
SELECT advertiser_id, model, to_json(list(DISTINCT date ORDER BY date))::VARCHAR AS dates
FROM {ENTRIES}
GROUP BY ALL
"""

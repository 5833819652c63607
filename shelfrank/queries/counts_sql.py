"""DuckDB SQL equivalents of the ``counts`` queries."""

from shelfrank.queries.shared_sql import ALL_COUNTS, EVENTS, HAS_PRODUCT, MAY

DAILY_PRODUCT_COUNTS = f"""
SELECT date, advertiser_id, product_id, {ALL_COUNTS} FROM {EVENTS} WHERE date IS NOT NULL GROUP BY ALL
"""

MERGE_LATE_COUNTS = f"""
SELECT date, advertiser_id, product_id, {ALL_COUNTS}, count(received_at) AS late_rows
FROM (FROM {EVENTS} UNION ALL BY NAME FROM late_events WHERE type IN ('view', 'impression', 'click'))
WHERE {HAS_PRODUCT} AND date IS NOT NULL
GROUP BY ALL
"""

ADVANCE_WINDOW_TOTALS = f"""
SELECT advertiser_id, product_id, {ALL_COUNTS}, DATE '2023-05-31' AS window_end
FROM {EVENTS}
WHERE {MAY}
GROUP BY ALL
"""

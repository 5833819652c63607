"""DuckDB SQL equivalents of the ``storage_steps`` queries."""

from shelfrank.queries.csv_exchange_sql import DATA_LINES, PARSED_LINES
from shelfrank.queries.publishing_sql import PUBLISH_STAGED_BATCH
from shelfrank.queries.shared_sql import (
    ACTIVE,
    FITS_DATABASE,
    recommendations_for_date_sql,
)

_EMPTY_AS_NULL = (
    "nullif(advertiser_id, '') AS advertiser_id, nullif(product_id, '') AS product_id"
)

UPLOADED_AD_EVENTS = f"""
SELECT advertiser_id, product_id, type, date, object_key
FROM {PARSED_LINES}
WHERE dataset = 'ads_views' AND status = 'ok'
"""

UPLOADED_DATE_TEXTS = f"""
SELECT date_text, count(*) AS lines, day AS date FROM {DATA_LINES} WHERE fits AND date_text IS NOT NULL GROUP BY ALL
"""

VIEWS_THROUGH_CSV = f"SELECT * REPLACE ({_EMPTY_AS_NULL}) FROM product_views"

BATCH_THROUGH_CSV = f"SELECT * REPLACE ({_EMPTY_AS_NULL}, nullif(model, '') AS model) FROM staging_recommendations"

ADS_THROUGH_STAGE = f"SELECT * FROM ads_views WHERE {ACTIVE}"

BATCH_IN_NEW_STORE = "SELECT * FROM staging_recommendations"

RANKINGS_IN_NEW_STORE = f"SELECT * FROM {recommendations_for_date_sql('2023-05-31')}"

TOTALS_AFTER_REPLACING_DATES = f"""
SELECT date, model, count(*) AS row_count, count(DISTINCT advertiser_id) AS advertisers, max(ranking) AS max_ranking
FROM ({PUBLISH_STAGED_BATCH})
GROUP BY ALL
"""

PICKS_UNDER_PRIMARY_KEY = "SELECT * FROM best_picks"

BATCH_APPENDED_TO_DATABASE = (
    f"SELECT * FROM staging_recommendations WHERE {FITS_DATABASE}"
)

RESTAGED_BATCH = "SELECT * FROM staging_recommendations"

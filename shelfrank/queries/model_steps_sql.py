"""DuckDB SQL equivalents of the ``model_steps`` queries."""

from shelfrank.queries.rankings_sql import TOP_CTR, TOP_PRODUCTS
from shelfrank.queries.shared_sql import (
    ACTIVE,
    AD_COUNTS,
    AD_EVENTS,
    HAS_PRODUCT,
    MAY,
    click_rates_sql,
    dates,
    lists,
    ranking_sql,
    view_counts,
)

_VIEWS = view_counts("true")
_RATES = click_rates_sql("true")

ACTIVE_VIEWS = f"SELECT * FROM product_views WHERE {ACTIVE}"

LISTED_AD_EVENTS = f"""
SELECT *, (SELECT count(*) FROM advertiser_ids l WHERE l.advertiser_id = a.advertiser_id) AS times_listed
FROM ads_views a
WHERE {ACTIVE}
"""

VIEWS_IN_WINDOW = f"SELECT * FROM product_views WHERE {MAY}"

VIEWS_UP_TO_TODAY = "SELECT * FROM product_views WHERE date <= current_date"

VIEWS_BY_DATE = "SELECT * FROM product_views ORDER BY date NULLS LAST"

AD_TYPES = "SELECT advertiser_id, product_id, type FROM ads_views"

CLICKS = "SELECT * FROM ads_views WHERE type = 'click'"

VIEW_COUNTS = f"SELECT * FROM {_VIEWS}"

AD_TYPE_COUNTS = f"SELECT advertiser_id, product_id, {AD_COUNTS} FROM {AD_EVENTS} WHERE {HAS_PRODUCT} GROUP BY ALL"

IMPRESSION_COUNTS = f"SELECT advertiser_id, product_id, impressions FROM {_RATES}"

IMPRESSIONS_WITH_CLICKS = (
    f"SELECT * EXCLUDE (ctr) REPLACE (nullif(clicks, 0) AS clicks) FROM {_RATES}"
)

IMPRESSIONS_WITH_ZERO_CLICKS = f"SELECT * EXCLUDE (ctr) FROM {_RATES}"

CLICK_RATES = f"SELECT * FROM {_RATES}"

HIGHEST_VIEWS = f"SELECT advertiser_id, max(product_views) AS max_product_views FROM {_VIEWS} GROUP BY ALL"

CLICK_RATES_WITH_HIGHEST = (
    f"SELECT *, max(ctr) OVER (PARTITION BY advertiser_id) AS max_ctr FROM {_RATES}"
)

MOST_VIEWED_WITH_TIES = f"""
SELECT * FROM {_VIEWS} QUALIFY product_views = max(product_views) OVER (PARTITION BY advertiser_id)
"""

MOST_VIEWED = f"""
SELECT advertiser_id, min(product_id) AS product_id, product_views FROM ({MOST_VIEWED_WITH_TIES}) GROUP BY ALL
"""

FULL_VIEW_RANKING = f"SELECT * FROM {ranking_sql(_VIEWS, 'product_views', None)}"

CUT_VIEW_RANKING = f"SELECT * FROM {ranking_sql(_VIEWS, 'product_views')}"

LABELLED_VIEW_RANKING = f"SELECT *, DATE '2023-05-31' AS date, 'top_products' AS model FROM ({CUT_VIEW_RANKING})"

STACKED_RANKINGS = f"""
SELECT *, 'top_products' AS model FROM ({TOP_PRODUCTS})
UNION ALL BY NAME
SELECT *, 'top_ctr' AS model FROM ({TOP_CTR})
"""

BACKFILL_PREVIEW = f"SELECT * FROM {lists(dates('2023-05-24', '2023-05-31'))}"

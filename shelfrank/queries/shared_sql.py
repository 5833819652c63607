"""Shared subqueries for the DuckDB SQL statements.

They deliberately use separate aggregations, joins and full sorts so that they validate the optimized Spark
plans independently instead of duplicating their logic.
"""

MAY = "date BETWEEN DATE '2023-05-01' AND DATE '2023-05-31'"
ACTIVE = "advertiser_id IN (SELECT advertiser_id FROM advertiser_ids)"
ACTIVE_IN_MAY = f"{ACTIVE} AND {MAY}"
HAS_PRODUCT = "advertiser_id IS NOT NULL AND product_id IS NOT NULL"
LATEST_STORE_DATE = "(SELECT max(date) FROM recommendations)"
STORE_COLUMNS = "date, advertiser_id, product_id, ranking, model"
BOTH_MODELS = "model IN ('top_products', 'top_ctr')"
FITS_DATABASE = (
    "greatest(length(advertiser_id), length(product_id), length(model), 0) <= 255"
)

AD_COUNTS = "count(*) FILTER (type = 'impression') AS impressions, count(*) FILTER (type = 'click') AS clicks"
ALL_COUNTS = f"count(*) FILTER (type = 'view') AS product_views, {AD_COUNTS}"

AD_EVENTS = "(SELECT * FROM ads_views WHERE type IN ('impression', 'click'))"

EVENTS = f"""(
    SELECT advertiser_id, product_id, 'view' AS type, date FROM product_views WHERE {HAS_PRODUCT}
    UNION ALL
    SELECT advertiser_id, product_id, type, date FROM {AD_EVENTS} WHERE {HAS_PRODUCT}
)"""

ENTRIES = f"""(
    SELECT date, advertiser_id, model, product_id, min(ranking) AS ranking
    FROM recommendations
    WHERE {HAS_PRODUCT} AND date IS NOT NULL AND model IS NOT NULL AND ranking IS NOT NULL
    GROUP BY ALL
)"""

REQUESTS = "(SELECT DISTINCT * FROM api_requests)"


def dates(start_date: str, end_date: str) -> str:
    """Build a subquery with one ``run_date`` per day from ``start_date`` to ``end_date``, inclusive."""
    series = f"generate_series(DATE '{start_date}', DATE '{end_date}', INTERVAL 1 DAY)"
    return f"(SELECT day::DATE AS run_date FROM {series} AS days(day))"


def view_counts(
    where: str, log: str = "product_views", keys: str = "advertiser_id, product_id"
) -> str:
    """Build a subquery that counts views with a non-null date per product."""
    return f"(SELECT {keys}, count(date) AS product_views FROM {log} WHERE {HAS_PRODUCT} AND {where} GROUP BY ALL)"


def click_rates_sql(
    where: str, log: str = "ads_views", keys: str = "advertiser_id, product_id"
) -> str:
    """Build a subquery of impressions, clicks and CTR for each product with at least one impression."""
    impressions_sql, clicks_sql = (
        f"(SELECT {keys}, count(*) AS n FROM {log} WHERE {HAS_PRODUCT} AND {where} AND type = '{event}' GROUP BY ALL)"
        for event in ("impression", "click")
    )
    return f"""(
        SELECT {keys}, s.n AS impressions, coalesce(c.n, 0) AS clicks, coalesce(c.n, 0) / s.n AS ctr
        FROM {impressions_sql} s LEFT JOIN {clicks_sql} c USING ({keys})
    )"""


def ranking_sql(
    source: str, score_col: str, k: int | None = 20, keys: str = "advertiser_id"
) -> str:
    """Build a subquery that adds ``ranking`` by descending score, keeping the top ``k`` per partition if set."""
    return f"""(
        SELECT *, (row_number() OVER (PARTITION BY {keys} ORDER BY {score_col} DESC, product_id))::INT AS ranking
        FROM {source} {f"QUALIFY ranking <= {k}" if k else ""}
    )"""


def lists(
    run_dates: str,
    views: str = "product_views",
    ads: str = "ads_views",
    active_filter: str = ACTIVE,
) -> str:
    """Build a subquery of both models' recommendations for each run date."""
    views, ads = (
        f"(SELECT * FROM {log} JOIN {run_dates} ON date BETWEEN run_date - 30 AND run_date)"
        for log in (views, ads)
    )
    keys = "run_date, advertiser_id, product_id"
    partition_keys = "run_date, advertiser_id"
    return f"""(
        SELECT run_date AS date, advertiser_id, product_id, ranking, 'top_products' AS model
        FROM {ranking_sql(view_counts(active_filter, views, keys), "product_views", keys=partition_keys)}
        UNION ALL
        SELECT run_date, advertiser_id, product_id, ranking, 'top_ctr'
        FROM {ranking_sql(click_rates_sql(active_filter, ads, keys), "ctr", keys=partition_keys)}
    )"""


def recommendations_for_date_sql(run_date: str) -> str:
    """Build a subquery of both models' recommendations for a single run date."""
    return lists(dates(run_date, run_date))

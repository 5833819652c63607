"""Traffic reports computed directly from the event logs.

Window functions in this module only run over rows already aggregated by date, so window partition size is bounded
by the number of dates, regardless of an advertiser's or product's traffic volume.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.constants import WINDOW_DAYS
from shelfrank.functions.dates import week_start
from shelfrank.functions.nulls import all_not_null
from shelfrank.functions.rates import ctr, total
from shelfrank.functions.windows import partition_window
from shelfrank.operators.events import (
    active_totals,
    ad_events,
    daily_counts,
    totals,
    view_events,
)
from shelfrank.operators.ranking import rank_all
from shelfrank.operators.skew import join_lookup
from shelfrank.schemas import ADVERTISER_KEY, COUNT_COLUMNS, PRODUCT_KEY
from shelfrank.workspace import materialize


def compute_product_funnel(
    events: DataFrame, advertisers: DataFrame, end: date, days: int = WINDOW_DAYS
) -> DataFrame:
    """Return views, impressions and clicks per product, with its share of the advertiser's views and impressions.

    A view share well above the impression share indicates a popular product that is under-advertised.
    """
    counts = materialize(active_totals(events, advertisers, end, days), "funnel")
    advertiser_totals = counts.groupBy(*ADVERTISER_KEY).agg(
        F.sum("product_views").alias("all_views"),
        F.sum("impressions").alias("all_impressions"),
    )
    return join_lookup(counts, advertiser_totals, ADVERTISER_KEY).select(
        *PRODUCT_KEY,
        *COUNT_COLUMNS,
        ctr().alias("ctr"),
        F.try_divide("product_views", "all_views").alias("view_share"),
        F.try_divide("impressions", "all_impressions").alias("impression_share"),
    )


def compute_view_concentration(
    views: DataFrame, advertisers: DataFrame, end: date, days: int = WINDOW_DAYS
) -> DataFrame:
    """Rank all viewed products and compute the cumulative view share, which separates the head from the long tail."""
    counts = active_totals(view_events(views), advertisers, end, days)
    return rank_all(counts, ADVERTISER_KEY, "product_views").select(
        *PRODUCT_KEY,
        "product_views",
        "ranking",
        F.col("running_total").alias("running_views"),
        (F.col("running_total") / F.col("group_total")).alias("running_share"),
    )


def compute_rolling_product_ctr(ads: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Return daily impressions and clicks per product, with totals and CTR for the window ending on each date."""
    trailing_window = (
        partition_window(*PRODUCT_KEY)
        .orderBy(F.unix_date("date"))
        .rangeBetween(-days, 0)
    )
    return (
        daily_counts(ad_events(ads))
        .select(
            *PRODUCT_KEY,
            "date",
            "impressions",
            "clicks",
            F.sum("impressions").over(trailing_window).alias("window_impressions"),
            F.sum("clicks").over(trailing_window).alias("window_clicks"),
        )
        .withColumn("window_ctr", ctr("window_clicks", "window_impressions"))
    )


def ctr_anomalies(
    ads: DataFrame, days: int = WINDOW_DAYS, threshold: float = 3.29
) -> DataFrame:
    """Return the dates on which an advertiser's CTR deviates from its baseline over the preceding ``days`` days.

    Uses a binomial z-score. The default threshold gives a false positive rate of one day in a thousand.
    """
    baseline_window = (
        Window.partitionBy(*ADVERTISER_KEY)
        .orderBy(F.unix_date("date"))
        .rangeBetween(-days, -1)
    )
    base_ctr = F.col("base_ctr")
    expected = F.col("impressions") * base_ctr
    return (
        totals(ad_events(ads), [*ADVERTISER_KEY, "date"])
        .withColumn(
            "base_ctr",
            ctr(
                F.sum("clicks").over(baseline_window),
                F.sum("impressions").over(baseline_window),
            ),
        )
        .where((F.col("impressions") > 0) & (base_ctr > 0) & (base_ctr < 1))
        .withColumn(
            "z_score",
            F.try_divide(F.col("clicks") - expected, F.sqrt(expected * (1 - base_ctr))),
        )
        .where(F.abs("z_score") > threshold)
    )


def compute_traffic_rollup(events: DataFrame) -> DataFrame:
    """Return traffic and distinct product counts by advertiser and week, with subtotals for each and a grand total.

    The first grouping sets produce one row per product and week, plus an all-time row with a null week. Counting
    those rows gives exact distinct product counts at every level without a distinct aggregate over the raw events.
    """
    sum_exprs = [F.sum(name).alias(name) for name in COUNT_COLUMNS]
    advertiser = F.col("advertiser_id")
    product = F.col("product_id")
    week = F.col("week_start")
    level = (
        F.when(advertiser.isNotNull() & week.isNotNull(), "advertiser_week")
        .when(advertiser.isNotNull(), "advertiser")
        .when(week.isNotNull(), "week")
        .otherwise("total")
    )
    return (
        totals(
            events.withColumn("week_start", week_start("date")),
            [*PRODUCT_KEY, "week_start"],
        )
        .groupingSets(
            [[advertiser, product, week], [advertiser, product]],
            advertiser,
            product,
            week,
        )
        .agg(*sum_exprs)
        .groupingSets([[advertiser, week], [week]], advertiser, week)
        .agg(*sum_exprs, F.count("*").alias("products"))
        .select(
            level.alias("level"),
            advertiser,
            week,
            *COUNT_COLUMNS,
            "products",
            ctr().alias("ctr"),
        )
    )


def profile_late_arrivals(
    late_arrivals: DataFrame, days: int = WINDOW_DAYS
) -> DataFrame:
    """Return exact delay quantiles in days per advertiser, and the number of late events that missed every window.

    The last window containing an event is computed ``days`` + 1 days after the event date. Quantiles are derived
    from a histogram of delays, which avoids sorting or collecting an advertiser's events.
    """
    advertiser_window = Window.partitionBy(*ADVERTISER_KEY)
    histogram = (
        late_arrivals.where(all_not_null([*ADVERTISER_KEY, "date"]))
        .groupBy(
            *ADVERTISER_KEY,
            F.datediff(F.col("received_at").cast("date"), "date").alias("delay"),
        )
        .count()
        .withColumns(
            {
                "so_far": F.sum("count").over(advertiser_window.orderBy("delay")),
                "overall": F.sum("count").over(advertiser_window),
            }
        )
    )
    median, p95 = (
        F.min(
            F.when(
                100 * F.col("so_far") >= percentile * F.col("overall"), F.col("delay")
            )
        )
        for percentile in (50, 95)
    )
    return histogram.groupBy(*ADVERTISER_KEY).agg(
        F.sum("count").alias("late_rows"),
        median.alias("median_delay"),
        p95.alias("p95_delay"),
        F.max("delay").alias("max_delay"),
        total("count", F.col("delay") > days + 1).alias("too_late"),
    )

"""Variants of the two ranking models: multiple windows, trending products, CTR lower bound and rank fusion."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.constants import DAILY_MODELS, LIST_LENGTH, WINDOW_DAYS
from shelfrank.functions.dates import days_before, in_window
from shelfrank.functions.nulls import all_not_null
from shelfrank.functions.rates import capped_clicks, total, wilson_lower_bound
from shelfrank.operators.events import (
    ad_events,
    filter_active_lists,
    view_events,
    window_totals,
)
from shelfrank.operators.lists import entries, filter_latest_date
from shelfrank.operators.ranking import top_k
from shelfrank.schemas import ADVERTISER_KEY, PRODUCT_KEY


def rank_by_views_per_window(
    views: DataFrame,
    advertisers: DataFrame,
    run_date: date,
    windows: Sequence[int] = (0, 7, WINDOW_DAYS),
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Rank products by views for several window lengths, using a single scan and aggregation of the log."""
    age_days = days_before(run_date)
    view_counts = (
        view_events(views)
        .where(in_window(run_date, max(windows)) & all_not_null(PRODUCT_KEY))
        .groupBy(*PRODUCT_KEY)
        .agg(
            *[
                total("product_views", age_days <= days).alias(str(days))
                for days in windows
            ]
        )
        .unpivot(list(PRODUCT_KEY), None, "days", "product_views")
        .where(F.col("product_views") > 0)
        .select(F.col("days").cast("int"), *PRODUCT_KEY, "product_views")
    )
    return filter_active_lists(
        top_k(view_counts, ["days", *ADVERTISER_KEY], "product_views", k), advertisers
    )


def rank_trending_products(
    views: DataFrame,
    advertisers: DataFrame,
    run_date: date,
    period: int = 7,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Rank products by their increase in views in the last ``period`` days compared with the previous period."""
    is_recent = days_before(run_date) < period
    view_gains = (
        view_events(views)
        .where(in_window(run_date, 2 * period - 1) & all_not_null(PRODUCT_KEY))
        .groupBy(*PRODUCT_KEY)
        .agg(
            total("product_views", ~is_recent).alias("earlier_views"),
            total("product_views", is_recent).alias("recent_views"),
        )
        .withColumn("gain", F.col("recent_views") - F.col("earlier_views"))
        .where(F.col("gain") > 0)
    )
    return filter_active_lists(
        top_k(view_gains, ADVERTISER_KEY, "gain", k), advertisers
    )


def rank_by_ctr_lower_bound(
    ads: DataFrame,
    advertisers: DataFrame,
    run_date: date,
    days: int = WINDOW_DAYS,
    k: int = LIST_LENGTH,
    z: float = 1.96,
) -> DataFrame:
    """Rank products by the Wilson lower bound of CTR, so that small samples do not dominate the ranking."""
    ad_totals = window_totals(ad_events(ads), run_date, days).where(
        F.col("impressions") > 0
    )
    scored = ad_totals.withColumn(
        "score", wilson_lower_bound(capped_clicks(), F.col("impressions"), z)
    )
    return filter_active_lists(top_k(scored, ADVERTISER_KEY, "score", k), advertisers)


def blend_rankings(store: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Combine both models' latest rankings by Borda count: rank 1 scores ``k`` points and rank ``k`` scores one."""
    latest = filter_latest_date(store).where(
        F.col("model").isin(*DAILY_MODELS) & F.col("ranking").between(1, k)
    )
    borda_scores = (
        entries(latest)
        .groupBy(*PRODUCT_KEY)
        .agg(
            F.sum(k + 1 - F.col("ranking")).alias("points"),
            F.count("*").alias("models"),
        )
    )
    return top_k(borda_scores, ADVERTISER_KEY, "points", k)

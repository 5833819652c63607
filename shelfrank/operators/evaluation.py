"""Offline evaluation of recommendation lists against subsequent traffic."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.constants import DAILY_MODELS, LIST_LENGTH, WINDOW_DAYS
from shelfrank.functions.nulls import all_not_null
from shelfrank.functions.rates import ctr, total
from shelfrank.operators.events import (
    ad_events,
    has_positive_count,
    daily_counts,
    filter_active,
    sliding_totals,
    totals,
    view_events,
)
from shelfrank.operators.lists import (
    drop_null_rows,
    collect_distinct_dates,
    entries,
    latest_date_before,
    list_dates,
)
from shelfrank.operators.models import recommend
from shelfrank.operators.ranking import top_k
from shelfrank.operators.skew import join_lookup
from shelfrank.schemas import (
    ADVERTISER_KEY,
    ADVERTISER_MODEL_KEY,
    LIST_KEY,
    PRODUCT_KEY,
    PRODUCT_DAY_KEY,
)
from shelfrank.workspace import materialize


def next_day_hit_rate(store: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the share of next-day views and clicks on recommended products, per date and model."""
    valid_rows = drop_null_rows(store)
    list_date = F.date_sub("date", 1)
    # A date-only predicate lets the scan prune the log's other dates.
    has_prior_day_list = F.array_contains(
        collect_distinct_dates(valid_rows).scalar(), list_date
    )
    next_day_events = events.where(
        has_prior_day_list & (F.greatest("product_views", "clicks") > 0)
    )
    traffic = materialize(
        daily_counts(next_day_events.drop("impressions").withColumn("date", list_date)),
        "next-day",
    )
    traffic_totals = (
        valid_rows.select(*LIST_KEY)
        .distinct()
        .join(
            totals(traffic, ["date", *ADVERTISER_KEY]),
            ["date", *ADVERTISER_KEY],
            "left",
        )
        .groupBy("date", "model")
        .agg(
            F.count("*").alias("advertisers"),
            total("product_views").alias("product_views"),
            total("clicks").alias("clicks"),
        )
    )
    hits = (
        entries(store)
        .join(traffic, ["product_id", "advertiser_id", "date"])
        .groupBy("date", "model")
        .agg(
            F.sum("product_views").alias("hit_views"),
            F.sum("clicks").alias("hit_clicks"),
        )
    )
    return (
        traffic_totals.join(hits, ["date", "model"], "left")
        .fillna(0)
        .select(
            "date",
            "model",
            "advertisers",
            "product_views",
            "hit_views",
            "clicks",
            "hit_clicks",
        )
        .withColumn("view_hit_rate", F.try_divide("hit_views", "product_views"))
        .withColumn("click_hit_rate", F.try_divide("hit_clicks", "clicks"))
    )


def ctr_by_published_rank(store: DataFrame, ads: DataFrame) -> DataFrame:
    """Compute CTR by the product's rank in its advertiser's most recent list when the ad ran.

    The effective list is resolved once per advertiser and date. Its entries are unioned with that date's events
    and aggregated by product, which avoids joining the log. Events whose product is missing from the effective
    list are reported with a null ranking.
    """
    published = drop_null_rows(store).where(F.col("model").isin(*DAILY_MODELS))
    events = ad_events(ads).where(
        all_not_null(PRODUCT_KEY)
        & (F.col("date") > published.agg(F.min("date")).scalar())
    )
    effective_lists = materialize(
        totals(events, ["date", *ADVERTISER_KEY])
        .join(list_dates(published), list(ADVERTISER_KEY))
        .withColumn("list_date", latest_date_before("dates", F.col("date")))
        .where(F.isnotnull("list_date"))
        .drop("dates"),
        "lists-in-force",
    )
    event_dates = effective_lists.select("list_date", *LIST_KEY)
    ranks = join_lookup(
        published.withColumnRenamed("date", "list_date"),
        event_dates,
        ["list_date", *ADVERTISER_MODEL_KEY],
    )
    count_cols = ["impressions", "clicks"]
    best_ranks = [
        F.min(F.when(F.col("model") == model, F.col("ranking"))).alias(model)
        for model in DAILY_MODELS
    ]
    ranked_events = (
        events.unionByName(ranks, allowMissingColumns=True)
        .groupBy(*PRODUCT_DAY_KEY)
        .agg(*[total(name).alias(name) for name in count_cols], *best_ranks)
        .unpivot(count_cols, list(DAILY_MODELS), "model", "ranking")
    )
    ranked_totals = materialize(
        totals(ranked_events, ["model", "ranking"]), "events-by-rank"
    )
    negated_totals = ranked_totals.select(
        "model", *[(-F.col(name)).alias(name) for name in count_cols]
    )
    unranked_totals = totals(
        effective_lists.select("model", *count_cols).unionByName(negated_totals),
        ["model"],
    )
    totals_by_rank = ranked_totals.unionByName(
        unranked_totals, allowMissingColumns=True
    )
    return totals_by_rank.where(has_positive_count(totals_by_rank)).withColumn(
        "ctr", ctr()
    )


def score_lists(
    lists: DataFrame, future_clicks: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Score one date's lists against future ``clicks`` per product, using captured clicks and NDCG at ``k``."""
    dcg = total(F.col("clicks") / F.log2(F.col("ranking") + 1))
    actual_scores = (
        lists.join(future_clicks, list(PRODUCT_KEY), "left")
        .groupBy(*ADVERTISER_MODEL_KEY)
        .agg(total("clicks").alias("captured_clicks"), dcg.alias("dcg"))
    )
    ideal_dcg = (
        top_k(future_clicks, ADVERTISER_KEY, "clicks", k)
        .groupBy(*ADVERTISER_KEY)
        .agg(dcg.alias("ideal_dcg"))
    )
    upper_bounds = totals(future_clicks, ADVERTISER_KEY).join(
        ideal_dcg, list(ADVERTISER_KEY)
    )
    return actual_scores.join(upper_bounds, list(ADVERTISER_KEY), "left").select(
        *ADVERTISER_MODEL_KEY,
        "captured_clicks",
        F.zeroifnull("clicks").alias("future_clicks"),
        F.try_divide("dcg", "ideal_dcg").alias("ndcg"),
    )


def backtest(
    events: DataFrame,
    advertisers: DataFrame,
    run_date: date,
    horizon: int = 7,
    days: int = WINDOW_DAYS,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Rank as of ``run_date``, then score both models' lists against clicks over the next ``horizon`` days."""
    in_horizon = F.col("date").between(
        run_date + timedelta(1), run_date + timedelta(horizon)
    )
    future_clicks = totals(
        events.where(in_horizon & (F.col("clicks") > 0)).select(*PRODUCT_KEY, "clicks")
    )
    return score_lists(
        recommend(events, advertisers, run_date, days, k), future_clicks, k
    )


def tune_window_length(
    views: DataFrame,
    advertisers: DataFrame,
    start_date: date,
    end_date: date,
    windows: Sequence[int] = (0, 7, 14, WINDOW_DAYS),
    lengths: Sequence[int] = (5, 10, LIST_LENGTH),
) -> DataFrame:
    """Backtest the views model over a range of run dates, scoring each window and list length on next-day views.

    The log is scanned once, and each window is ranked once, since a shorter list is a prefix of a longer one.
    ``chosen`` flags the window with the most hits for each list length; ties go to the shorter window.
    """
    in_range = F.col("date").between(
        start_date - timedelta(max(windows)), end_date + timedelta(1)
    )
    daily = materialize(
        filter_active(daily_counts(view_events(views).where(in_range)), advertisers),
        "daily-views",
    )
    next_day_views = daily.where(F.col("date") > start_date).select(
        F.date_sub("date", 1).alias("date"),
        *PRODUCT_KEY,
        F.col("product_views").alias("next_views"),
    )
    views_per_window = daily.withColumn("days", F.explode(F.lit(list(windows))))
    window_counts = sliding_totals(
        views_per_window, start_date, end_date, F.col("days"), ["days", *PRODUCT_KEY]
    )
    hit_aggs = [
        F.struct(
            F.lit(days).alias("days"),
            F.lit(k).alias("k"),
            total(
                "next_views", (F.col("days") == days) & (F.col("ranking") <= k)
            ).alias("hits"),
        )
        for days in windows
        for k in lengths
    ]
    rank_window = Window.partitionBy("k").orderBy(F.desc("hits"), "days")
    return (
        top_k(
            window_counts,
            ["days", "date", *ADVERTISER_KEY],
            "product_views",
            max(lengths),
        )
        .join(next_day_views, list(PRODUCT_DAY_KEY))
        .agg(F.array(*hit_aggs).alias("outcomes"))
        .select(F.inline("outcomes"))
        .withColumn("next_views", next_day_views.agg(total("next_views")).scalar())
        .select(
            "days",
            "k",
            "next_views",
            "hits",
            F.try_divide("hits", "next_views").alias("hit_rate"),
            (F.row_number().over(rank_window) == 1).alias("chosen"),
        )
    )

"""The two recommendation models: most viewed products and highest click-through rate (CTR).

Each model produces a daily list over a trailing window and a single all-time top product. CTR is neither smoothed
nor capped: products with impressions but no clicks score 0, and products without impressions are not ranked.
"""

from collections.abc import Collection, Sequence
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.constants import (
    BEST_CTR,
    BEST_PRODUCT,
    LIST_LENGTH,
    TOP_CTR,
    TOP_PRODUCTS,
    WINDOW_DAYS,
)
from shelfrank.functions.dates import DateLike, in_window
from shelfrank.functions.rates import ctr
from shelfrank.operators.events import (
    ad_events,
    filter_active,
    filter_active_lists,
    filter_active_totals,
    sliding_totals,
    totals,
    view_events,
    window_totals,
)
from shelfrank.operators.ranking import filter_max_with_ties, top_k
from shelfrank.operators.skew import bucket_hot_keys
from shelfrank.schemas import (
    ADVERTISER_KEY,
    ADVERTISER_MODEL_KEY,
    BEST_PICKS_SCHEMA,
    PRODUCT_KEY,
    RECOMMENDATIONS_SCHEMA,
    create_empty_df,
)
from shelfrank.workspace import materialize


def with_ctr(counts: DataFrame) -> DataFrame:
    """Filter to rows with at least one impression and add a ``ctr`` column."""
    return counts.where(F.col("impressions") > 0).withColumn("ctr", ctr())


def rank_by_views(counts: DataFrame, run_date: date, k: int = LIST_LENGTH) -> DataFrame:
    """Select each advertiser's top ``k`` products by views from per-product totals, and add the run date."""
    return top_k(counts, ADVERTISER_KEY, "product_views", k).withColumn(
        "date", F.lit(run_date)
    )


def rank_by_ctr(counts: DataFrame, run_date: date, k: int = LIST_LENGTH) -> DataFrame:
    """Select each advertiser's top ``k`` products by CTR from per-product totals, and add the run date."""
    return top_k(with_ctr(counts), ADVERTISER_KEY, "ctr", k).withColumn(
        "date", F.lit(run_date)
    )


def top_products(
    views: DataFrame,
    advertisers: DataFrame,
    run_date: date,
    days: int = WINDOW_DAYS,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Return each active advertiser's ``k`` most viewed products in the window ending on the run date."""
    counts = window_totals(view_events(views), run_date, days)
    return filter_active_lists(rank_by_views(counts, run_date, k), advertisers)


def top_ctr(
    ads: DataFrame,
    advertisers: DataFrame,
    run_date: date,
    days: int = WINDOW_DAYS,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Return each active advertiser's ``k`` highest-CTR products in the window ending on the run date."""
    counts = window_totals(ad_events(ads), run_date, days)
    return filter_active_lists(rank_by_ctr(counts, run_date, k), advertisers)


def union_rankings(view_rankings: DataFrame, ctr_rankings: DataFrame) -> DataFrame:
    """Union two separately computed rankings, labelled by model. The other model's metrics are null in each row."""
    return view_rankings.withColumn("model", F.lit(TOP_PRODUCTS)).unionByName(
        ctr_rankings.withColumn("model", F.lit(TOP_CTR)), allowMissingColumns=True
    )


def rank_both(
    counts: DataFrame, k: int = LIST_LENGTH, by: Sequence[str] = ()
) -> DataFrame:
    """Rank view, impression and click totals for both models in one shuffle, adding ``model`` and ``ranking``."""
    score_cols = [
        F.nullifzero("product_views").cast("double").alias(TOP_PRODUCTS),
        ctr().alias(TOP_CTR),
    ]
    candidates_df = counts.unpivot(counts.columns, score_cols, "model", "score").where(
        F.col("score").isNotNull()
    )
    return top_k(candidates_df, [*by, *ADVERTISER_MODEL_KEY], "score", k).drop("score")


def build_rankings_with_metrics(
    events: DataFrame,
    advertisers: DataFrame,
    run_date: date,
    days: int = WINDOW_DAYS,
    k: int = LIST_LENGTH,
    window_end: DateLike | None = None,
) -> DataFrame:
    """Build both models' lists for one run date, including the metrics each row was ranked by.

    The window ends on the run date unless overridden by ``window_end``, for example with ``F.current_date()``.
    """
    counts = window_totals(events, run_date if window_end is None else window_end, days)
    is_views_model = F.col("model") == TOP_PRODUCTS
    return (
        filter_active_lists(rank_both(counts, k), advertisers)
        .withColumn("date", F.lit(run_date))
        .select(
            *RECOMMENDATIONS_SCHEMA.names,
            F.when(is_views_model, F.col("product_views")).alias("product_views"),
            F.when(~is_views_model, F.col("impressions")).alias("impressions"),
            F.when(~is_views_model, F.col("clicks")).alias("clicks"),
            F.when(~is_views_model, ctr()).alias("ctr"),
        )
    )


def recommend(
    events: DataFrame,
    advertisers: DataFrame,
    run_date: date,
    days: int = WINDOW_DAYS,
    k: int = LIST_LENGTH,
    window_end: DateLike | None = None,
) -> DataFrame:
    """Return the recommendations to publish for one run date."""
    ranked_df = build_rankings_with_metrics(
        events, advertisers, run_date, days, k, window_end
    )
    return ranked_df.select(RECOMMENDATIONS_SCHEMA.names)


def recommend_for_dates(
    events: DataFrame,
    advertisers: DataFrame,
    run_dates: Collection[date],
    days: int = WINDOW_DAYS,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Compute the output of ``recommend`` for multiple run dates, sharing scans of the required event dates.

    Each product fans out to one candidate per date, so events are partitioned by advertiser before the fan-out and
    only the top-k lists are shuffled afterwards. An initial pass finds advertisers too large for a single task.
    """
    if not run_dates:
        return create_empty_df(events.sparkSession, RECOMMENDATIONS_SCHEMA)
    for previous_date, next_date in pairwise(sorted(run_dates)):
        gap_start = previous_date + timedelta(1)
        gap_end = next_date - timedelta(days + 1)
        if gap_start <= gap_end:
            events = events.where(~F.col("date").between(gap_start, gap_end))
    start_date = min(run_dates)
    end_date = max(run_dates)
    in_range_df = events.where(in_window(end_date, days + (end_date - start_date).days))
    salted_df = events.withColumn(
        "_slice", bucket_hot_keys(in_range_df, "advertiser_id", "product_id")
    )
    counts = sliding_totals(
        salted_df,
        start_date,
        end_date,
        days,
        [*PRODUCT_KEY, "_slice"],
        together=[*ADVERTISER_KEY, "_slice"],
    )
    counts = counts.where(F.col("date").isin(*run_dates)).drop("_slice")
    return filter_active_lists(rank_both(counts, k, by=["date"]), advertisers).select(
        RECOMMENDATIONS_SCHEMA.names
    )


def product_ctr(ads: DataFrame, advertisers: DataFrame) -> DataFrame:
    """Return all-time impressions, clicks and CTR for active advertisers' products with at least one impression."""
    return with_ctr(filter_active_totals(totals(ad_events(ads)), advertisers))


def get_most_viewed_product(views: DataFrame, advertisers: DataFrame) -> DataFrame:
    """Return each active advertiser's most viewed product of all time."""
    top_df = top_k(totals(view_events(views)), ADVERTISER_KEY, "product_views", 1)
    return filter_active_lists(top_df, advertisers).drop("ranking")


def best_ctr(ads: DataFrame, advertisers: DataFrame) -> DataFrame:
    """Return each active advertiser's product with the highest all-time CTR."""
    top_df = top_k(with_ctr(totals(ad_events(ads))), ADVERTISER_KEY, "ctr", 1)
    return filter_active_lists(top_df, advertisers).drop("ranking")


def compute_all_time_scores(views: DataFrame, ads: DataFrame) -> DataFrame:
    """Compute each candidate's ``score`` for both all-time models.

    If a product is missing from a log, its counts for that log stay null. This distinguishes it from a candidate
    that scores 0 because all of its views have a null date.
    """
    events = view_events(views).unionByName(ad_events(ads), allowMissingColumns=True)
    score_cols = [
        F.col("product_views").cast("double").alias(BEST_PRODUCT),
        ctr().alias(BEST_CTR),
    ]
    return (
        totals(events)
        .unpivot(list(PRODUCT_KEY), score_cols, "model", "score")
        .where(F.col("score").isNotNull())
    )


def best_picks(views: DataFrame, ads: DataFrame, advertisers: DataFrame) -> DataFrame:
    """Return each active advertiser's top product for both all-time models, labelled by model."""
    top_df = top_k(
        compute_all_time_scores(views, ads), ADVERTISER_MODEL_KEY, "score", 1
    )
    return filter_active_lists(top_df, advertisers).select(BEST_PICKS_SCHEMA.names)


def get_best_products_with_ties(
    views: DataFrame, ads: DataFrame, advertisers: DataFrame
) -> DataFrame:
    """Return all products with an all-time top score. ``tied`` > 1 means a tie-break decides the top product."""
    scores_df = materialize(compute_all_time_scores(views, ads), "scores")
    top_df = filter_max_with_ties(
        filter_active(scores_df, advertisers), ADVERTISER_MODEL_KEY, "score"
    )
    return top_df.select(*ADVERTISER_MODEL_KEY, "product_id", "score", "tied")

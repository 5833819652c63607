"""Click-through rate predictions, view forecasts and product recommendations for the week after a cutoff date.

Each model starts from a baseline estimate and fits a correction on the last week before the cutoff.
Events after the cutoff are used only in the columns that report actual outcomes.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.constants import LIST_LENGTH, WINDOW_DAYS
from shelfrank.learning.features import (
    HORIZON_DAYS,
    OutlierLimits,
    ForecastFeature,
    effective_trials,
    past,
    count_past_days,
    build_product_examples,
    future_count,
    with_smoothed_ctr,
)
from shelfrank.learning.regression import fit_correction
from shelfrank.operators.events import daily_counts, filter_active_lists, view_events
from shelfrank.operators.ranking import top_k
from shelfrank.operators.spreading import repartition_by_keys
from shelfrank.schemas import ADVERTISER_KEY, COUNT_COLUMNS, PRODUCT_KEY

_LONG_TERM_VIEWS = ForecastFeature("product_views", half_life=14)
_SHORT_TERM_VIEWS = ForecastFeature("product_views", half_life=3)
_LONG_TERM_IMPRESSIONS = ForecastFeature("impressions", half_life=14)
# Log-odds beyond this would make a probability exactly 0 or 1.
_MAX_LOG_ODDS = 30


def predict_click_rates(
    events: DataFrame,
    cutoff: date,
    horizon: int = HORIZON_DAYS,
    limits: OutlierLimits = OutlierLimits(),
) -> DataFrame:
    """Return ``predicted_ctr`` and actual impressions and clicks for each product shown after the cutoff.

    The model is a logistic regression offset by the product's smoothed CTR. It trains only on products with
    earlier impressions, because the baseline estimate is uninformed when the log covers just one week.
    """
    sums = {name: past(name) for name in COUNT_COLUMNS}
    sums |= {
        "next_impressions": future_count("impressions"),
        "next_clicks": future_count("clicks"),
    }
    base_examples = build_product_examples(
        repartition_by_keys(events, PRODUCT_KEY), cutoff, horizon, sums, {}, limits
    )
    examples = with_smoothed_ctr(base_examples, limits).where("next_impressions > 0")
    log_odds = fit_correction(
        examples.where("training AND impressions > 0"),
        "binomial",
        label=F.least("next_clicks", "next_impressions") / F.col("next_impressions"),
        offset=F.log("product_ctr") - F.log1p(-F.col("product_ctr")),
        features=[
            *_ctr_lifts(),
            F.log1p("impressions"),
            F.log1p("product_views") - F.log1p("impressions"),
        ],
        weight=effective_trials("next_impressions", limits),
    )
    clipped_log_odds = F.greatest(
        F.least(log_odds, F.lit(_MAX_LOG_ODDS)), F.lit(-_MAX_LOG_ODDS)
    )
    return examples.where("NOT training").select(
        *PRODUCT_KEY,
        F.col("next_impressions").alias("impressions"),
        F.col("next_clicks").alias("clicks"),
        (1 / (1 + F.exp(-clipped_log_odds))).alias("predicted_ctr"),
    )


def forecast_views(
    views: DataFrame,
    cutoff: date,
    horizon: int = HORIZON_DAYS,
    limits: OutlierLimits = OutlierLimits(),
) -> DataFrame:
    """Return ``forecast_views``, a trailing-average baseline and actual views for each recently viewed product.

    The model is a linear regression offset by the product's long-term view forecast. It uses inverse-variance
    weights for count data, so that a few high-volume products do not dominate the fit.
    """
    num_dates = WINDOW_DAYS + 1
    sums = {
        "baseline_views": past("product_views", num_dates) * horizon / num_dates,
        "days_seen": count_past_days(),
        "actual_views": future_count("product_views"),
    }
    forecast_features = {"steady": _LONG_TERM_VIEWS, "quick": _SHORT_TERM_VIEWS}
    daily = daily_counts(view_events(repartition_by_keys(views, PRODUCT_KEY)))
    examples = build_product_examples(
        daily, cutoff, horizon, sums, forecast_features, limits
    ).where("baseline_views > 0")
    # One day of data cannot distinguish a launch from a spike, so cap new products relative to the top established one.
    max_established = examples.where("days_seen > 1").agg(F.max("steady")).scalar()
    new_product_cap = F.when(
        F.col("days_seen") == 1, limits.newcomer_factor * max_established
    )
    examples = examples.withColumns(
        {name: F.least(name, new_product_cap) for name in forecast_features}
    )
    long_term = F.col("steady")
    forecast = fit_correction(
        examples.where("training"),
        "gaussian",
        label=_clip_label("actual_views", long_term, limits),
        offset=long_term,
        features=[long_term, F.col("quick") - long_term],
        weight=1 / (1 + long_term),
    )
    return examples.where("NOT training").select(
        *PRODUCT_KEY,
        "baseline_views",
        "actual_views",
        F.greatest(forecast, F.lit(0.0)).alias("forecast_views"),
    )


def recommend_by_expected_clicks(
    events: DataFrame,
    advertisers: DataFrame,
    cutoff: date,
    horizon: int = HORIZON_DAYS,
    k: int = LIST_LENGTH,
    limits: OutlierLimits = OutlierLimits(),
) -> DataFrame:
    """Return each active advertiser's top ``k`` recently shown products by expected clicks (``score``).

    The model is a Poisson regression offset by expected impressions times smoothed CTR. Ranking by raw CTR
    would instead favour products with very few impressions.
    """
    sums = {
        "impressions": past("impressions"),
        "clicks": past("clicks"),
        "recent_impressions": past("impressions", WINDOW_DAYS + 1),
        "next_clicks": future_count("clicks"),
    }
    forecast_features = {
        "expected_impressions": _LONG_TERM_IMPRESSIONS,
        "expected_views": _SHORT_TERM_VIEWS,
    }
    history = repartition_by_keys(events.where(F.col("date") <= cutoff), PRODUCT_KEY)
    base_examples = build_product_examples(
        history, cutoff, horizon, sums, forecast_features, limits
    )
    examples = with_smoothed_ctr(base_examples, limits).where("recent_impressions > 0")
    log_exposure = F.log(F.col("expected_impressions") + 0.1)
    log_clicks = fit_correction(
        examples.where("training"),
        "poisson",
        label=_clip_label(
            "next_clicks", F.exp(log_exposure) * F.col("product_ctr"), limits
        ),
        offset=log_exposure + F.log("product_ctr"),
        features=[*_ctr_lifts(), log_exposure, F.log1p("expected_views")],
    )
    # Round so that products with identical histories tie regardless of floating-point summation order.
    scored = examples.where("NOT training").select(
        *PRODUCT_KEY, F.round(F.exp(log_clicks), 9).alias("score")
    )
    ranked = filter_active_lists(top_k(scored, ADVERTISER_KEY, "score", k), advertisers)
    return ranked.select(*ADVERTISER_KEY, "ranking", "product_id", "score")


def _clip_label(label_column: str, expected: Column, limits: OutlierLimits) -> Column:
    """Cap the training label at a large multiple of the estimate so that spikes do not dominate the fit."""
    return F.least(F.col(label_column), limits.burst_factor * (expected + 3))


def _ctr_lifts() -> list[Column]:
    """Return the log lift of advertiser CTR over overall CTR, and of product CTR over advertiser CTR."""
    return [
        F.log("advertiser_ctr") - F.log("overall_ctr"),
        F.log("product_ctr") - F.log("advertiser_ctr"),
    ]

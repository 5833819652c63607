"""Point-in-time product features, with labels from the subsequent forecast horizon."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.dates import days_before
from shelfrank.functions.nulls import all_not_null
from shelfrank.functions.rates import ctr, capped_clicks, total
from shelfrank.operators.skew import join_lookup
from shelfrank.schemas import ADVERTISER_KEY, PRODUCT_KEY
from shelfrank.workspace import materialize

HORIZON_DAYS = 7

# Prior strength, in clicks, for shrinking advertiser CTR towards overall CTR and product CTR towards advertiser CTR.
_ADVERTISER_PRIOR_CLICKS = 5.0
_PRODUCT_PRIOR_CLICKS = 3.0
# Half-life, in days, of the weights used to estimate a product's launch date. Limits the impact of outlier dates.
_LAUNCH_HALF_LIFE = 120
# An inactivity gap that has this probability for an active product is treated as a 50% chance of retirement.
_RETIREMENT_PROBABILITY = 0.01


@dataclass(frozen=True)
class OutlierLimits:
    """Limits on the influence of extreme counts. They cap values without dropping rows; ``math.inf`` disables a limit.

    ``most_evidence`` caps the effective number of trials that one product contributes to a pooled rate or a fit.
    ``burst_factor`` is the multiple of the baseline above which a daily count or training label counts as a spike.
    ``newcomer_factor`` caps a product seen on only one day at this multiple of the top established product's rate.
    """

    most_evidence: float = 500.0
    burst_factor: float = 10.0
    newcomer_factor: float = 3.0


@dataclass(frozen=True)
class ForecastFeature:
    """A feature that projects a count over the horizon from the product's current daily rate."""

    count: str
    half_life: float

    @property
    def decay(self) -> float:
        """The exponential decay rate per day."""
        return math.log(2) / self.half_life


def build_product_examples(
    events: DataFrame,
    cutoff: date,
    horizon: int,
    sums: Mapping[str, Column],
    forecasts: Mapping[str, ForecastFeature],
    limits: OutlierLimits,
) -> DataFrame:
    """Build up to two rows per product with the named ``sums`` and ``forecasts``, in one scan of the full history.

    The ``training`` row is computed as of ``horizon`` days before the cutoff, so its label is known by the
    cutoff. The other row is computed as of the cutoff and is used for inference. Build ``sums`` from
    ``past`` and, for labels only, ``future_count``.
    """
    in_range = F.col("date") <= cutoff + timedelta(horizon)
    rates = {
        name: _estimate_daily_rate(F.col(name), spec.decay, limits.burst_factor)
        for name, spec in forecasts.items()
    }
    aggregates = {
        **sums,
        **{name: _aggregate_activity(spec) for name, spec in forecasts.items()},
    }
    examples = (
        events.where(in_range & all_not_null(PRODUCT_KEY))
        .withColumn("training", F.explode(F.lit([True, False])))
        .withColumn(
            "age", days_before(cutoff) - F.when(F.col("training"), horizon).otherwise(0)
        )
        .where(F.col("age") >= -horizon)
        .groupBy("training", *PRODUCT_KEY)
        .agg(*[aggregate.alias(name) for name, aggregate in aggregates.items()])
        .withColumns({name: horizon * rate for name, rate in rates.items()})
    )
    return materialize(examples, "examples")


def past(count_col: str, lookback_days: int | None = None) -> Column:
    """Sum ``count_col`` through the as-of date, over all history or the last ``lookback_days`` days."""
    return total(
        count_col,
        (
            F.col("age") >= 0
            if lookback_days is None
            else F.col("age").between(0, lookback_days - 1)
        ),
    )


def count_past_days() -> Column:
    """Count the days with events through the as-of date. Expects daily counts as input."""
    return F.count_if(F.col("age") >= 0)


def future_count(count_col: str) -> Column:
    """Sum ``count_col`` over the horizon. For labels only: using it as a feature causes target leakage."""
    return total(count_col, F.col("age") < 0)


def effective_trials(impressions_col: str, limits: OutlierLimits) -> Column:
    """Return a product's effective sample size for pooled estimates: near its impressions at first, then saturating.

    Additional impressions only refine the product's own rate, so no single product can dominate the estimate.
    """
    return F.col(impressions_col) / (1 + F.col(impressions_col) / limits.most_evidence)


def with_smoothed_ctr(examples: DataFrame, limits: OutlierLimits) -> DataFrame:
    """Add ``overall_ctr``, ``advertiser_ctr`` and ``product_ctr``, each shrunk towards the previous level.

    The rates use historical ``impressions`` and ``clicks`` and lie strictly between 0 and 1. A product
    without history falls back to its advertiser's rate, and a new advertiser to the overall rate.
    """
    impressions = total(effective_trials("impressions", limits)).alias("shown")
    clicks = total(
        effective_trials("impressions", limits) * ctr(capped_clicks())
    ).alias("clicked")
    overall = examples.groupBy("training").agg(
        ((clicks + 1) / (impressions + 2)).alias("overall_ctr")
    )
    advertisers = (
        examples.groupBy("training", *ADVERTISER_KEY)
        .agg(impressions, clicks)
        .join(F.broadcast(overall), "training")  # Only two rows, so safe to broadcast.
        .withColumn(
            "advertiser_ctr",
            _shrink_ctr(
                F.col("clicked"), "shown", "overall_ctr", _ADVERTISER_PRIOR_CLICKS
            ),
        )
        .drop("shown", "clicked")
    )
    product_ctr = _shrink_ctr(
        capped_clicks(), "impressions", "advertiser_ctr", _PRODUCT_PRIOR_CLICKS
    )
    with_rates = join_lookup(
        examples,
        materialize(advertisers, "advertiser-rates"),
        ["training", *ADVERTISER_KEY],
    )
    return with_rates.withColumn("product_ctr", product_ctr)


def _aggregate_activity(spec: ForecastFeature) -> Column:
    age, count = F.col("age"), F.col(spec.count)
    is_observed = (age >= 0) & (count > 0)
    recency_weight = F.pow(0.5, age / _LAUNCH_HALF_LIFE)
    return F.struct(
        total(count, is_observed).alias("events"),
        total(count * F.exp(-spec.decay * age), is_observed).alias("weighted_events"),
        F.count_if(is_observed).alias("days"),
        F.max(F.when(is_observed, count)).alias("peak"),
        F.max_by(age, F.when(is_observed, count)).alias("peak_age"),
        F.try_divide(
            total(age * recency_weight, is_observed), total(recency_weight, is_observed)
        ).alias("middle_age"),
        F.min(F.when(is_observed, age)).alias("last_age"),
    )


def _estimate_daily_rate(activity: Column, decay: float, burst_factor: float) -> Column:
    """Estimate a product's current events per day as an exponentially weighted average.

    This corrects three biases of a plain average. A single-day spike, such as bot traffic, is capped, provided
    the input is daily counts. A new product is averaged only over the days since its launch, estimated by
    reflecting its last active day about the weighted mean of its active days, and moved earlier if it has few
    events. A product inactive for longer than its earlier rate would explain has probably been retired, so its
    rate is discounted.
    """
    baseline = F.try_divide(activity.events - activity.peak, activity.days - 1)
    excess = F.greatest(activity.peak - burst_factor * baseline, F.lit(0))
    events = activity.events - excess

    launch_age = F.greatest(
        2 * activity.middle_age - activity.last_age,
        activity.last_age + activity.days - 1,
    )
    lifetime = launch_age + 1 + F.try_divide(F.lit(10), events * events)
    weighted_events = activity.weighted_events - excess * F.exp(
        -decay * activity.peak_age
    )
    weighted_days = F.expm1(-decay * lifetime) / math.expm1(-decay)

    gap_probability = F.pow(1 - activity.last_age / lifetime, events)
    active_probability = gap_probability / (gap_probability + _RETIREMENT_PROBABILITY)
    return F.zeroifnull(active_probability * weighted_events / weighted_days)


def _shrink_ctr(
    clicks: Column, impressions_col: str, prior_ctr_col: str, prior_clicks: float
) -> Column:
    return (clicks + prior_clicks) / (
        F.col(impressions_col) + prior_clicks / F.col(prior_ctr_col)
    )

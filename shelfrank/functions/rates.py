"""Click-through rate (CTR) expressions and supporting aggregates."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def ctr(
    clicks: Column | str = "clicks", impressions: Column | str = "impressions"
) -> Column:
    """Return clicks per impression, unrounded. The result may exceed 1 and is null when there are no impressions."""
    return F.try_divide(clicks, impressions)


def capped_clicks() -> Column:
    """Cap clicks at impressions, for models that treat each impression as one trial."""
    return F.least("clicks", "impressions")


def wilson_lower_bound(successes: Column, trials: Column, z: float) -> Column:
    """Return the lower bound of the Wilson score interval (Wilson, 1927).

    The standard formula suffers from catastrophic cancellation. Multiplying through by its conjugate gives
    exactly 0 for zero successes, so products without clicks tie instead of being ordered by rounding error.
    """
    proportion = successes / trials
    margin = z * F.sqrt(successes * (1 - proportion) + z * z / 4)
    return successes * proportion / (successes + z * z / 2 + margin)


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``where``, returning 0 instead of null if there are none."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(value if where is None else F.when(where, value)), F.lit(0))

"""Empirical Bayes for click-through rates: one beta prior for all products, fitted by maximum likelihood.

The beta-binomial likelihood depends on the data only through the histograms of per-product successes,
failures and trials, which Spark aggregates. Counts that sum to at most N have fewer than sqrt(2N) + 1
distinct values, so the histograms stay small for any event log and the optimisation needs no further scan.
"""

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.rates import capped_clicks
from shelfrank.workspace import materialize

LOWEST, HIGHEST = 0.01, 10_000.0

_GRID_POINTS = 25
_TOLERANCE = 1e-7
_STIRLING_THRESHOLD = 30


def smooth_ctr(counts: DataFrame) -> DataFrame:
    """Return the fitted prior and the posterior mean ``smoothed_ctr`` for each product with impressions."""
    shown_products = materialize(
        counts.where(F.col("impressions") > 0), "shown-products"
    )
    alpha, beta = fit_prior(shown_products)
    return shown_products.withColumns(
        {
            "prior_alpha": F.lit(alpha),
            "prior_beta": F.lit(beta),
            "smoothed_ctr": (capped_clicks() + alpha)
            / (F.col("impressions") + alpha + beta),
        }
    )


def fit_prior(counts: DataFrame) -> tuple[float, float]:
    """Estimate alpha and beta by bounded maximum likelihood from per-product ``impressions`` and ``clicks``."""
    parts = {
        "hits": capped_clicks(),
        "misses": F.col("impressions") - capped_clicks(),
        "trials": F.col("impressions"),
    }
    unpivoted = counts.unpivot(
        [], [value.alias(name) for name, value in parts.items()], "part", "value"
    )
    bins = sorted(unpivoted.groupBy("part", "value").count().collect())
    success_term, failure_term, trial_term = (
        _log_rising_sum(
            [(value, frequency) for part, value, frequency in bins if part == name]
        )
        for name in parts
    )

    def fit_alpha(beta: float) -> float:
        return _maximise(
            lambda alphas: success_term(alphas) - trial_term(alphas + beta)
        )

    def profile_log_likelihood(betas: np.ndarray) -> np.ndarray:
        alphas = np.array([fit_alpha(beta) for beta in betas])
        return success_term(alphas) + failure_term(betas) - trial_term(alphas + betas)

    beta = _maximise(profile_log_likelihood)
    return fit_alpha(beta), beta


def _maximise(objective: Callable[[np.ndarray], np.ndarray]) -> float:
    """Find the argmax by iteratively refining a log-spaced grid. Handles flat ridges and maxima on a bound."""
    low, high = LOWEST, HIGHEST
    while True:
        grid = np.geomspace(low, high, _GRID_POINTS)
        best_index = int(np.argmax(objective(grid)))
        if high / low < 1 + _TOLERANCE * _GRID_POINTS:
            return float(grid[best_index])
        low = grid[max(best_index - 1, 0)]
        high = grid[min(best_index + 1, _GRID_POINTS - 1)]


def _log_rising_sum(
    histogram: list[tuple[int, int]],
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that maps x to the sum of log(gamma(x + value) / gamma(x)) over the histogram."""
    values, frequencies = np.array(histogram, dtype=float).reshape(-1, 2).T
    return (
        lambda x: (_log_gamma(x[:, None] + values) - _log_gamma(x)[:, None])
        @ frequencies
    )


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Compute log-gamma with Stirling's series, using ``math.lgamma`` for arguments too small for the series."""
    result = (x - 0.5) * np.log(x) - x + math.log(math.tau) / 2
    result += (1 / 12 - (1 / 360 - 1 / (1260 * x * x)) / (x * x)) / x
    is_small = x < _STIRLING_THRESHOLD
    result[is_small] = [math.lgamma(value) for value in x[is_small]]
    return result

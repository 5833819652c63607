"""Rank aggregation using Bradley-Terry strengths, fitted with the MM algorithm (Hunter, 2004).

Each pair of products in a list is one comparison, won by the lower ``ranking``; a tie is half a win each. As
regularization, each product gets one win and one loss against an opponent of strength 1, keeping strengths finite::

    strength <- (wins + 1) / (2 / (strength + 1) + sum over its comparisons of 1 / (strength + opponent))

The pairs are never materialized, so the cost is linear in the number of entries regardless of list length.
Wins are derived by sorting. For the sum, 1 / x is approximated to twelve digits by about 60 terms
w * exp(-t * x). Each term of 1 / (strength + opponent) then separates into a product factor and an opponent
factor, so the opponent factors can be aggregated once per list.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.constants import HISTORY_DAYS
from shelfrank.functions.windows import partition_window
from shelfrank.learning.per_advertiser import LocalSolver, solve_per_advertiser
from shelfrank.operators.lists import entries, filter_recent_dates
from shelfrank.operators.ranking import rank_all
from shelfrank.operators.skew import join_lookup
from shelfrank.schemas import ADVERTISER_KEY, LIST_KEY, PRODUCT_KEY
from shelfrank.workspace import materialize, drop_materialized

# Roughly one second of compute and a few hundred megabytes of memory per task.
ROWS_PER_TASK = 100_000

_RESULT_SCHEMA = "advertiser_id string, product_id string, strength double, ranking int"

# Quadrature terms for x up to 1: the trapezoidal rule for the integral of exp(-t * x) over t, after the
# double-exponential substitution t = exp(u - exp(-u)) of Takahasi and Mori (1974).
_QUADRATURE_STEP = 0.28
_QUADRATURE_NODES = -3.6 + _QUADRATURE_STEP * np.arange(2_000)
_QUADRATURE_RATES = np.exp(_QUADRATURE_NODES - np.exp(-_QUADRATURE_NODES))
_QUADRATURE_WEIGHTS = (
    _QUADRATURE_STEP * _QUADRATURE_RATES * (1 + np.exp(-_QUADRATURE_NODES))
)
# Terms are negligible once t * x exceeds this value.
_EXPONENT_CUTOFF = 45


def consensus_ranking(
    store: DataFrame,
    days: int = HISTORY_DAYS,
    iterations: int = 10,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Compute ``strength`` and ``ranking`` for every product in each advertiser's recent lists, across all models."""
    listed = entries(filter_recent_dates(store, days))
    distributed_fn = partial(_solve_distributed, iterations=iterations)
    return solve_per_advertiser(
        listed,
        rows_per_task,
        _make_local_solver(iterations),
        distributed_fn,
        _RESULT_SCHEMA,
    )


def reciprocal_terms(low: float, high: float) -> tuple[np.ndarray, np.ndarray]:
    """Return rates t and weights w such that sum(w * exp(-t * x)) approximates 1 / x on ``[low, high]``."""
    n_terms = np.searchsorted(_QUADRATURE_RATES, _EXPONENT_CUTOFF * high / low)
    return _QUADRATURE_RATES[:n_terms] / high, _QUADRATURE_WEIGHTS[:n_terms] / high


def _make_local_solver(iterations: int) -> LocalSolver:
    def solve(table: pa.Table) -> pa.Table:
        products, models = (
            table[name].combine_chunks().dictionary_encode()
            for name in ("product_id", "model")
        )
        list_key = (
            table["date"].to_numpy().astype(np.int64) * len(table)
            + models.indices.to_numpy()
        )
        _, list_idx, list_sizes = np.unique(
            list_key, return_inverse=True, return_counts=True
        )
        list_ends = np.cumsum(list_sizes)

        # Pack (list, ranking) into one sort key, so wins and ties can be counted by binary search.
        sort_key = (list_idx << 32) + table["ranking"].to_numpy()
        order = np.argsort(sort_key)
        sort_key = sort_key[order]
        list_idx = list_idx[order]
        product_idx = products.indices.to_numpy()[order]
        tie_start = np.searchsorted(sort_key, sort_key, "left")
        tie_end = np.searchsorted(sort_key, sort_key, "right")
        wins = np.bincount(
            product_idx, list_ends[list_idx] - tie_end + (tie_end - tie_start - 1) / 2
        )

        strength = np.ones(len(wins))
        for _ in range(iterations):
            high = 2 * strength.max()
            n_terms = np.searchsorted(
                _QUADRATURE_RATES, _EXPONENT_CUTOFF * high / (2 * strength.min())
            )
            own = np.exp(np.outer(strength / -high, _QUADRATURE_RATES[:n_terms]))[
                product_idx
            ]
            others = np.add.reduceat(own, list_ends - list_sizes)[list_idx] - own
            pair_sum = (
                np.bincount(
                    product_idx,
                    np.einsum("et,et,t->e", own, others, _QUADRATURE_WEIGHTS[:n_terms]),
                )
                / high
            )
            strength = (wins + 1) / (2 / (strength + 1) + pair_sum)

        result = pa.table({"product_id": products.dictionary, "strength": strength})
        return (
            result.sort_by([("strength", "descending"), ("product_id", "ascending")])
            .add_column(0, "advertiser_id", table["advertiser_id"][: len(result)])
            .append_column("ranking", [np.arange(1, len(result) + 1, dtype=np.int32)])
        )

    return solve


def _solve_distributed(listed: DataFrame, iterations: int) -> DataFrame:
    """Fit strengths with one row per list entry. Per-list sums use partial aggregation and are joined back."""
    product_window = partition_window(*PRODUCT_KEY)
    strength = F.col("strength")
    state = _with_wins(listed).withColumns(
        {"wins": F.sum("wins").over(product_window), "strength": F.lit(1.0)}
    )
    prev_checkpoints = []
    for _ in range(iterations):
        state = materialize(
            state.select(*LIST_KEY, "product_id", "wins", "strength"), "strengths"
        )
        drop_materialized(*prev_checkpoints)
        rates, weights = reciprocal_terms(
            *state.agg(2 * F.min(strength), 2 * F.max(strength)).first()
        )
        terms_sql = ", ".join(
            f"sum(exp(-{rate}D * strength))" for rate in rates.tolist()
        )
        list_sums = materialize(
            state.groupBy(*LIST_KEY).agg(F.expr(f"array({terms_sql}) AS sums")),
            "list-sums",
        )
        prev_checkpoints = [state, list_sums]
        pair_sum = F.sum(_pairwise_reciprocal_sum(rates, weights)).over(product_window)
        new_strength = (F.col("wins") + 1) / (2 / (strength + 1) + pair_sum)
        state = join_lookup(state, list_sums, LIST_KEY).withColumn(
            "strength", new_strength
        )
    product_strengths = state.groupBy(*PRODUCT_KEY).agg(
        F.max(strength).alias("strength")
    )
    return rank_all(product_strengths, ADVERTISER_KEY, "strength").select(
        *PRODUCT_KEY, "strength", "ranking"
    )


def _pairwise_reciprocal_sum(rates: np.ndarray, weights: np.ndarray) -> Column:
    """Compute each entry's sum of 1 / (strength + opponent) from its ``strength`` and its list's ``sums``."""

    @F.arrow_udf("double")
    def sum_reciprocals(strength: pa.Array, list_sums: pa.Array) -> pa.Array:
        own = np.exp(np.outer(strength.to_numpy(), -rates))
        others = list_sums.flatten().to_numpy().reshape(own.shape) - own
        return pa.array(np.einsum("et,et,t->e", own, others, weights))

    return sum_reciprocals("strength", "sums")


def _with_wins(listed: DataFrame) -> DataFrame:
    """Add ``wins``: the number of worse-ranked entries in the same list, plus half a win per tie."""
    positions = listed.withColumnRenamed("ranking", "place")
    reverse_ranked = rank_all(positions, LIST_KEY, "place")
    wins = reverse_ranked.groupBy(*LIST_KEY, "place").agg(
        (F.avg("ranking") - 1).alias("wins")
    )
    return join_lookup(positions, materialize(wins, "wins"), [*LIST_KEY, "place"])

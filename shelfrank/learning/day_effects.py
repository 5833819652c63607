"""Estimate product click-through rates adjusted for advertiser-level day effects.

The model is clicks = impressions x product rate x day factor. Factors start at 1, and rates and factors are
updated alternately. A pseudocount of one click shrinks the factors of low-traffic days towards 1::

    rate   <- product's clicks / sum of the factors of its impressions
    factor <- (1 + day's clicks) / (1 + sum of the rates of its impressions)
"""

from datetime import date
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.constants import WINDOW_DAYS
from shelfrank.functions.dates import days_before, in_window
from shelfrank.functions.rates import ctr
from shelfrank.learning.per_advertiser import LocalSolver, solve_per_advertiser
from shelfrank.operators.events import ad_events, daily_counts, filter_active
from shelfrank.operators.skew import join_lookup
from shelfrank.schemas import ADVERTISER_KEY, PRODUCT_KEY
from shelfrank.workspace import materialize, drop_materialized

# Roughly one second of compute and tens of megabytes of memory per task.
ROWS_PER_TASK = 500_000

_COUNT_COLUMNS = ("impressions", "clicks")
_RESULT_SCHEMA = "advertiser_id string, product_id string, impressions long, clicks long, adjusted_ctr double"


def day_adjusted_ctr(
    ads: DataFrame,
    advertisers: DataFrame,
    end: date,
    days: int = WINDOW_DAYS,
    iterations: int = 10,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Compute ``adjusted_ctr`` for active advertisers' products that have impressions in the window.

    Clicks on dates when the product had no impressions are excluded.
    """
    daily = daily_counts(ad_events(ads).where(in_window(end, days))).where(
        F.col("impressions") > 0
    )
    cells = filter_active(daily, advertisers).select(
        *PRODUCT_KEY, days_before(end).alias("age"), *_COUNT_COLUMNS
    )
    distributed_fn = partial(_solve_distributed, days=days, iterations=iterations)
    return solve_per_advertiser(
        cells,
        rows_per_task,
        _make_local_solver(iterations),
        distributed_fn,
        _RESULT_SCHEMA,
    )


def _make_local_solver(iterations: int) -> LocalSolver:
    def solve(cells: pa.Table) -> pa.Table:
        products = cells["product_id"].combine_chunks().dictionary_encode()
        product_idx = products.indices.to_numpy()
        day_idx, cell_impressions, cell_clicks = (
            cells[name].to_numpy() for name in ("age", *_COUNT_COLUMNS)
        )
        impressions = np.bincount(product_idx, cell_impressions)
        clicks = np.bincount(product_idx, cell_clicks)
        rate = clicks / impressions
        day_clicks = np.bincount(day_idx, cell_clicks)
        for _ in range(iterations - 1):
            factor = (1 + day_clicks) / (
                1 + np.bincount(day_idx, cell_impressions * rate[product_idx])
            )
            rate = clicks / np.bincount(product_idx, cell_impressions * factor[day_idx])
        return pa.table(
            {
                "advertiser_id": cells["advertiser_id"][: len(rate)],
                "product_id": products.dictionary,
                "impressions": impressions.astype(np.int64),
                "clicks": clicks.astype(np.int64),
                "adjusted_ctr": rate,
            }
        )

    return solve


def _solve_distributed(cells: DataFrame, days: int, iterations: int) -> DataFrame:
    """Fit the model with one row of daily counts per product and one row of day factors per advertiser.

    Each iteration is then a lookup join and a partial aggregation, so product rows are never reshuffled.
    """
    by_age = F.map_from_entries(
        F.collect_list(F.struct("age", F.struct(*_COUNT_COLUMNS)))
    ).alias("by_age")
    arrays = [
        f"transform(sequence(0, {days}), age -> zeroifnull(by_age[age].{n})) AS daily_{n}"
        for n in _COUNT_COLUMNS
    ]
    grouped = cells.groupBy(*PRODUCT_KEY).agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS], by_age
    )
    products = materialize(
        grouped.selectExpr(*PRODUCT_KEY, *_COUNT_COLUMNS, *arrays), "product-days"
    )

    factor_sql = "(1 + sum(daily_clicks[{0}])) / (1 + sum(adjusted_ctr * daily_impressions[{0}]))"
    factors_agg = F.array(
        *[F.expr(factor_sql.format(age)) for age in range(days + 1)]
    ).alias("factors")
    weighted_impressions = F.zip_with(
        "daily_impressions", "factors", lambda impressions, factor: impressions * factor
    )
    exposure = F.aggregate(weighted_impressions, F.lit(0.0), lambda acc, x: acc + x)
    rates = products.withColumn("adjusted_ctr", ctr())
    prev_checkpoints = []
    for _ in range(iterations - 1):
        factors = materialize(
            rates.where(F.col("clicks") > 0).groupBy(*ADVERTISER_KEY).agg(factors_agg),
            "day-factors",
        )
        drop_materialized(*prev_checkpoints)
        prev_checkpoints = [factors]
        rates = join_lookup(products, factors, ADVERTISER_KEY, "left")
        rates = rates.withColumn("adjusted_ctr", F.zeroifnull(ctr("clicks", exposure)))
    return rates.select(*PRODUCT_KEY, *_COUNT_COLUMNS, "adjusted_ctr")

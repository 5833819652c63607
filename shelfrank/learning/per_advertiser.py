"""Iterative model fitting that runs independently for each advertiser."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.skew import join_lookup
from shelfrank.schemas import ADVERTISER_KEY
from shelfrank.workspace import materialize

LocalSolver = Callable[[pa.Table], pa.Table]


def solve_per_advertiser(
    df: DataFrame,
    rows_per_task: int,
    local_solver: LocalSolver,
    distributed_solver: Callable[[DataFrame], DataFrame],
    schema: str,
) -> DataFrame:
    """Route each advertiser to a local or distributed solver by row count, and union the results.

    Advertisers with at most ``rows_per_task`` rows use ``local_solver``, which needs one shuffle for all iterations.
    Larger ones use ``distributed_solver``, which must give the same result without moving their rows to one task.
    Pass a closure as ``local_solver``: it is serialized by value, so workers do not need this package installed.
    """
    df = materialize(df, "fit-input")
    large_keys = (
        df.groupBy(*ADVERTISER_KEY)
        .count()
        .where(F.col("count") > rows_per_task)
        .drop("count")
    )
    if large_keys.isEmpty():
        return df.groupBy(*ADVERTISER_KEY).applyInArrow(local_solver, schema)
    large_keys = materialize(large_keys, "large-advertisers")
    small_df, large_df = (
        join_lookup(df, large_keys, ADVERTISER_KEY, how)
        for how in ("left_anti", "left_semi")
    )
    return (
        small_df.groupBy(*ADVERTISER_KEY)
        .applyInArrow(local_solver, schema)
        .unionByName(distributed_solver(large_df))
    )

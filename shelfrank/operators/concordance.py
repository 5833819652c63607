"""Exact counts of concordant and discordant pairs, without enumerating the pairs.

Both rankings are treated as base-32 numbers. Two rows with different ranks are ordered by their most significant
differing digit and share the prefix above it. For each combination of digit positions, one per ranking, rows
are grouped by those prefixes and counted in a grid indexed by the two digits. Each pair is therefore counted
in exactly one grid, and a grid has at most 32 x 32 cells regardless of list length. Typical lists need only
one digit, and so only one grid.
"""

from collections.abc import Callable, Sequence
from operator import gt, lt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.nulls import all_not_null
from shelfrank.operators.skew import join_lookup
from shelfrank.operators.spreading import repartition_by_keys, estimate_num_partitions
from shelfrank.workspace import materialize

_DIGIT_BITS = 5


def count_concordance(df: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    """Count the row pairs per group that integer columns ``x`` and ``y`` rank in the same or opposite order.

    The counts are returned as ``concordant`` and ``discordant``. Pairs tied in either column count as neither,
    and rows with a null in either column are ignored. ``df`` is scanned more than once.
    """
    # The offset makes negative ranks non-negative without changing the low-order digits of the others.
    points = df.where(all_not_null([x, y])).select(
        *keys,
        (F.col(x).cast("long") + 2**31).alias("x"),
        (F.col(y).cast("long") + 2**31).alias("y"),
    )
    multi_digit_groups = (
        points.groupBy(*keys)
        .agg(_highest_varying_digit("x"), _highest_varying_digit("y"))
        .where(F.greatest("x_top", "y_top") > 0)
    )
    grid_points = join_lookup(
        points, materialize(multi_digit_groups, "wide-groups"), keys, "left"
    )
    for axis in ("x", "y"):
        positions = F.sequence(F.lit(0), F.zeroifnull(f"{axis}_top"))
        shifted_rank = F.expr(f"shiftright({axis}, {_DIGIT_BITS} * {axis}_position)")
        grid_points = grid_points.withColumn(
            f"{axis}_position", F.explode(positions)
        ).withColumns(
            {
                f"{axis}_above": F.shiftright(shifted_rank, _DIGIT_BITS),
                axis: shifted_rank % 2**_DIGIT_BITS,
            }
        )
    grid_keys = [*keys, "x_position", "x_above", "y_position", "y_above"]
    return (
        repartition_by_keys(grid_points, grid_keys, estimate_num_partitions(points))
        .groupBy(*grid_keys, "x", "y")
        .count()
        .groupBy(*grid_keys)
        .agg(F.collect_list(F.struct("x", "y", "count")).alias("cells"))
        .groupBy(*keys)
        .agg(
            F.sum(_count_grid_pairs(gt)).alias("concordant"),
            F.sum(_count_grid_pairs(lt)).alias("discordant"),
        )
    )


def _highest_varying_digit(axis: str) -> Column:
    varying_bits = F.length(F.bin(F.min(axis).bitwiseXOR(F.max(axis))))
    return ((varying_bits - 1) / _DIGIT_BITS).cast("int").alias(f"{axis}_top")


def _count_grid_pairs(compare_y: Callable[[Column, Column], Column]) -> Column:
    """Count the row pairs in a grid where ``x`` increases and ``y`` satisfies ``compare_y``."""
    zero = F.lit(0).cast("long")

    def count_matching_rows(cell: Column) -> Column:
        def add_if_matching(acc: Column, other: Column) -> Column:
            is_match = (other["x"] > cell["x"]) & compare_y(other["y"], cell["y"])
            return F.when(is_match, acc + other["count"]).otherwise(acc)

        return F.aggregate("cells", zero, add_if_matching)

    return F.aggregate(
        "cells", zero, lambda acc, cell: acc + cell["count"] * count_matching_rows(cell)
    )

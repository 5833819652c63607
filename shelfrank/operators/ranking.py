"""Per-group ranking that scales to groups too large for a single task.

Rankings start at 1 and are ordered by descending score, with ties broken by ascending ``product_id``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.functions.windows import partition_window
from shelfrank.operators.skew import join_lookup
from shelfrank.workspace import materialize

_LARGE_GROUP_BUCKETS = 256


def top_k(df: DataFrame, keys: Sequence[str], score_col: str, k: int) -> DataFrame:
    """Return the top ``k`` products per group, with a ``ranking`` column.

    Spark applies the limit within each input partition before the shuffle, so a large group shuffles only ``k``
    rows per partition. That optimization is disabled for very large ``k``, so hash buckets are ranked first instead.
    """
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        product_bucket = F.pmod(F.xxhash64("product_id"), F.lit(_LARGE_GROUP_BUCKETS))
        df = _top_k_by_row_number(df, [*keys, product_bucket], score_col, k).drop(
            "ranking"
        )
    return _top_k_by_row_number(df, keys, score_col, k)


def rank_all(df: DataFrame, keys: Sequence[str], score_col: str) -> DataFrame:
    """Rank every product in each group, adding ``ranking``, ``running_total`` and ``group_total``.

    The totals are sums of ``score_col``. Rows are range-partitioned and ranked within each partition, and groups
    that span partitions are offset by the counts and sums of the preceding ones. Only a partition's first and
    last group can span partitions, which bounds the broadcast at two rows per partition. Keys must not be null.
    """
    sort_order = _ranking_order(score_col)
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *sort_order).withColumn(
            "_slice", F.spark_partition_id()
        ),
        "slices",
    )
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        partitioned_df.groupBy(*keys, "_slice")
        .agg(F.count("*").alias("_rows"), F.sum(score_col).alias("_sum"))
        .select(
            *keys,
            "_slice",
            F.sum("_rows").over(preceding_window).alias("_rows_before"),
            F.sum("_sum").over(preceding_window).alias("_sum_before"),
            F.sum("_sum").over(group_window).alias("_group_sum"),
            F.count("*").over(group_window).alias("_slices"),
        )
        .where(F.col("_slices") > 1)
    )
    local_window = Window.partitionBy(*keys, "_slice")
    running_window = local_window.orderBy(*sort_order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return partitioned_df.join(
        F.broadcast(offsets_df), [*keys, "_slice"], "left"
    ).select(
        *df.columns,
        (F.row_number().over(running_window) + F.zeroifnull("_rows_before"))
        .cast("int")
        .alias("ranking"),
        (F.sum(score_col).over(running_window) + F.zeroifnull("_sum_before")).alias(
            "running_total"
        ),
        F.coalesce("_group_sum", F.sum(score_col).over(local_window)).alias(
            "group_total"
        ),
    )


def compute_group_max(df: DataFrame, keys: Sequence[str], score_col: str) -> DataFrame:
    """Return the maximum of ``score_col`` per group, as ``max_<score_col>``."""
    return df.groupBy(*keys).agg(F.max(score_col).alias(f"max_{score_col}"))


def with_group_max(df: DataFrame, keys: Sequence[str], score_col: str) -> DataFrame:
    """Add the group's maximum ``score_col`` to every row. ``df`` is scanned more than once."""
    return join_lookup(df, compute_group_max(df, keys, score_col), keys, "left")


def filter_max_with_ties(
    df: DataFrame, keys: Sequence[str], score_col: str
) -> DataFrame:
    """Keep all rows with their group's maximum ``score_col``, adding their count as ``tied``.

    Avoids ``rank() = 1``, which would send every tied row to one task; a whole catalogue can tie at zero.
    ``df`` is scanned more than once.
    """
    max_scores_df = (
        df.groupBy(*keys, score_col)
        .agg(F.count("*").alias("tied"))
        .groupBy(*keys)
        .agg(
            F.max(score_col).alias(score_col), F.max_by("tied", score_col).alias("tied")
        )
    )
    return join_lookup(
        df, materialize(max_scores_df, "best-scores"), [*keys, score_col]
    )


def _ranking_order(score_col: str) -> list[Column]:
    return [F.desc(score_col), F.asc("product_id")]


def _top_k_by_row_number(
    df: DataFrame, keys: Sequence[Column | str], score_col: str, k: int
) -> DataFrame:
    row_number = F.row_number().over(
        partition_window(*keys).orderBy(*_ranking_order(score_col))
    )
    return df.withColumn("ranking", row_number).where(F.col("ranking") <= k)

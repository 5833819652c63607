"""Partitioning helpers that keep shuffles small and partition sizes bounded as tables grow."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.schemas import ADVERTISER_KEY, PRODUCT_KEY, PRODUCT_DAY_KEY
from shelfrank.session import session_defaults

ROWS_PER_TASK_CONF = "spark.shelfrank.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 750_000


def estimate_num_partitions(df: DataFrame) -> int:
    """Enough tasks for all cores, and for about ``spark.shelfrank.rowsPerTask`` rows each. Counts the rows."""
    spark = df.sparkSession
    rows_per_task = int(spark.conf.get(ROWS_PER_TASK_CONF, str(_DEFAULT_ROWS_PER_TASK)))
    return max(-(-df.count() // rows_per_task), spark.sparkContext.defaultParallelism)


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Hash-partition by high-cardinality keys before aggregations whose grouping columns include those keys.

    By default, Spark aggregates within each scan task and then in a fixed number of shuffle partitions, and tasks in
    both stages hold all their groups in memory. Here the partition count scales with the row count instead.
    """
    return df.repartition(num_partitions or estimate_num_partitions(df), *keys)


def repartition_by_key_range(events: DataFrame, num_partitions: int) -> DataFrame:
    """Range-partition events by date, advertiser and product. Spark runs an extra pass to find balanced ranges.

    This single shuffle serves both the per-key aggregation and the date-partitioned write, with few files per date.
    """
    return events.repartitionByRange(num_partitions, *PRODUCT_DAY_KEY)


def sort_partitions_by_product(df: DataFrame) -> DataFrame:
    """Cluster rows by advertiser and product within each partition to improve compression in the next shuffle.

    Each task sorts its entire input, so run the job under ``use_small_input_splits``.
    """
    product_hash = F.hash(*[name for name in PRODUCT_KEY if name in df.columns]).cast(
        "long"
    )
    # Sorting by a single long is much faster than sorting by two strings.
    sort_key = F.shiftleft(F.hash(*ADVERTISER_KEY).cast("long"), 32).bitwiseOR(
        product_hash + 2**31
    )
    # The optimizer eliminates a sort directly before a shuffle; the inline generator prevents that.
    return df.sortWithinPartitions(sort_key).select(
        F.inline(F.array(F.struct(*df.columns)))
    )


def use_small_input_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily use input splits small enough to sort in memory, unless the session already sets a split size."""
    return session_defaults(spark, {"spark.sql.files.maxPartitionBytes": "32m"})

"""The store: a table of published recommendation lists, partitioned by run date."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from shelfrank.schemas import ADVERTISER_KEY, RECOMMENDATIONS_SCHEMA
from shelfrank.sources.table import Table


def open_store(spark: SparkSession, path: str) -> Table:
    """Open the store at ``path``.

    Files are sorted by advertiser, so lookups skip most of each file. Writes do not shuffle, since a batch
    contains few dates; a job that writes many dates at once must rebalance the data itself.
    """
    return Table(
        spark,
        path,
        RECOMMENDATIONS_SCHEMA,
        arrange=lambda df: df.sortWithinPartitions("date", *ADVERTISER_KEY),
    )


def open_staging(store: Table) -> Table:
    """Open the store's staging table, which contains the batch from the latest run."""
    return Table(
        store.spark, f"{store.path}/staging", RECOMMENDATIONS_SCHEMA, partition_by=None
    )


def read_recent(store: Table, days: int = 0) -> DataFrame:
    """Read the store's latest date and the preceding ``days`` days, pruning older partitions."""
    version = store.version()
    dates = version.dates()
    return store.read(
        [day for day in dates if dates[-1] - day <= timedelta(days)], version
    )

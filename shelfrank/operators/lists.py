"""Shared queries on the recommendation store, used by the reports.

A *list* consists of the rows for one date, advertiser and model. The store has no key constraint, so a list may
contain duplicates, nulls and any number of rows. *Latest* always means the maximum date across the whole store,
not per advertiser.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.constants import HISTORY_DAYS
from shelfrank.functions.nulls import all_not_null
from shelfrank.schemas import ADVERTISER_MODEL_KEY, LIST_KEY, RECOMMENDATIONS_SCHEMA


def latest_date(store: DataFrame) -> DataFrame:
    """Return a single row with the store's ``latest_date``, which is null if no row has a date."""
    return store.agg(F.max("date").alias("latest_date"))


def filter_latest_date(store: DataFrame) -> DataFrame:
    """Filter to the latest date. Uses a scalar subquery instead of a join to enable partition pruning."""
    return store.where(F.col("date") == latest_date(store).scalar())


def filter_recent_dates(store: DataFrame, days: int = HISTORY_DAYS) -> DataFrame:
    """Filter to the latest date and the preceding ``days`` days."""
    return store.where(F.col("date") >= F.date_sub(latest_date(store).scalar(), days))


def drop_null_rows(store: DataFrame) -> DataFrame:
    """Drop rows with a null in any column of the recommendations schema."""
    return store.where(all_not_null(RECOMMENDATIONS_SCHEMA.names))


def entries(store: DataFrame) -> DataFrame:
    """Drop rows with nulls and deduplicate products within each list, keeping the minimum ranking."""
    return (
        drop_null_rows(store)
        .groupBy(*LIST_KEY, "product_id")
        .agg(F.min("ranking").alias("ranking"))
    )


def collect_distinct_dates(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Collect an ascending ``dates`` array, per key or globally. Its size is bounded at one element per day."""
    distinct_df = df.select(*keys, "date").distinct()
    return distinct_df.groupBy(*keys).agg(
        F.sort_array(F.collect_list("date")).alias("dates")
    )


def list_dates(store: DataFrame) -> DataFrame:
    """Return the ``dates`` that have a list for each advertiser and model."""
    return collect_distinct_dates(drop_null_rows(store), ADVERTISER_MODEL_KEY)


def latest_date_before(dates: Column | str, cutoff_date: Column) -> Column:
    """Return the latest date in the array strictly before ``cutoff_date``, or null if there is none."""
    return F.array_max(F.filter(dates, lambda date: date < cutoff_date))

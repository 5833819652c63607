"""Convert logs to events, and filter and aggregate them.

An *event* row has ``advertiser_id``, ``product_id``, ``date`` and a subset of the count columns ``product_views``,
``impressions`` and ``clicks``. A raw log row is an event with counts of 0 or 1. Daily aggregates have the same
schema, so any function that takes events accepts either.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.constants import CLICK, IMPRESSION, VIEW, WINDOW_DAYS
from shelfrank.functions.dates import DateLike, in_window
from shelfrank.functions.nulls import all_not_null
from shelfrank.functions.windows import partition_window
from shelfrank.operators.skew import fits_broadcast, join_salted
from shelfrank.operators.spreading import (
    sort_partitions_by_product,
    estimate_num_partitions,
)
from shelfrank.schemas import (
    ADVERTISER_KEY,
    COUNT_COLUMNS,
    PRODUCT_KEY,
    PRODUCT_DAY_KEY,
)
from shelfrank.workspace import materialize

# Broadcast threshold multiplier for the active list, since the alternative is shuffling an entire log.
_ACTIVE_LIST_ALLOWANCE = 10


def view_events(views: DataFrame) -> DataFrame:
    """Convert product views to events. Rows with a null date are kept with a view count of 0."""
    return views.select(
        *PRODUCT_DAY_KEY, F.col("date").isNotNull().cast("long").alias("product_views")
    )


def ad_events(ads: DataFrame) -> DataFrame:
    """Convert impressions and clicks to events. Rows of other types are dropped."""
    return _events_by_type(ads, impressions=IMPRESSION, clicks=CLICK)


def late_events(late_feed: DataFrame) -> DataFrame:
    """Convert the late-arriving feed to events. Product views have their own ``type`` value in this feed."""
    return _events_by_type(
        late_feed, product_views=VIEW, impressions=IMPRESSION, clicks=CLICK
    )


def union_log_events(views: DataFrame, ads: DataFrame) -> DataFrame:
    """Union both logs as events, so that a single aggregation replaces two aggregations and a join."""
    padded_views = view_events(views).withColumns(
        {"impressions": F.lit(0), "clicks": F.lit(0)}
    )
    return padded_views.unionByName(
        ad_events(ads).withColumn("product_views", F.lit(0))
    )


def filter_active(df: DataFrame, advertisers: DataFrame) -> DataFrame:
    """Filter to active advertisers. Duplicate list entries do not duplicate rows, and null keys never match."""
    return make_active_filter(advertisers)(df)


def make_active_filter(
    advertisers: DataFrame, costly_rows: bool = False
) -> Callable[[DataFrame], DataFrame]:
    """Build a ``filter_active`` function to reuse across tables or batches, checking the list's size only once.

    A list too large to broadcast requires two passes over the input, which ``costly_rows`` then materializes first.
    """
    ids = advertisers.select(*ADVERTISER_KEY)
    broadcast_ids = next(
        (
            df
            for df in (ids, ids.distinct())
            if fits_broadcast(df, _ACTIVE_LIST_ALLOWANCE)
        ),
        None,
    )

    def apply_filter(df: DataFrame) -> DataFrame:
        if broadcast_ids is not None:
            return df.join(
                F.broadcast(broadcast_ids), list(ADVERTISER_KEY), "left_semi"
            ).select(df.columns)
        input_df = materialize(df, "totals") if costly_rows else df
        return join_salted(input_df, ids, ADVERTISER_KEY, "left_semi").select(
            df.columns
        )

    return apply_filter


def filter_active_totals(totals_df: DataFrame, advertisers: DataFrame) -> DataFrame:
    """Apply ``filter_active`` to a log aggregate, computing it only once regardless of the active list's size."""
    return make_active_filter(advertisers, costly_rows=True)(totals_df)


def filter_active_lists(lists: DataFrame, advertisers: DataFrame) -> DataFrame:
    """Like ``filter_active``, for inputs with few rows per advertiser, where a plain join cannot skew.

    Advertisers are ranked independently, so filtering the ranked lists is equivalent to filtering the
    logs. This avoids a lookup per event and works for an active list of any size.
    """
    # Use an inner join because the optimizer would push a semi-join down below the ranking.
    return lists.join(
        advertisers.select(*ADVERTISER_KEY).distinct(), list(ADVERTISER_KEY)
    ).select(lists.columns)


def totals(events: DataFrame, keys: Sequence[str] = PRODUCT_KEY) -> DataFrame:
    """Sum the count columns per key. Events with a null in any key column are dropped."""
    sum_exprs = [F.sum(name).alias(name) for name in get_count_columns(events)]
    return events.where(all_not_null(keys)).groupBy(*keys).agg(*sum_exprs)


def daily_counts(events: DataFrame) -> DataFrame:
    """Aggregate events to one row per date, advertiser and product."""
    return totals(events, PRODUCT_DAY_KEY)


def window_totals(
    events: DataFrame, end_date: DateLike, days: int = WINDOW_DAYS
) -> DataFrame:
    """Sum counts per product over the trailing window ending on ``end_date``."""
    return totals(events.where(in_window(end_date, days)))


def active_totals(
    events: DataFrame,
    advertisers: DataFrame,
    end_date: DateLike,
    days: int = WINDOW_DAYS,
) -> DataFrame:
    """Sum counts per product for active advertisers over the trailing window ending on ``end_date``.

    Aggregating before filtering avoids shuffling raw events. If the active list is broadcast, the optimizer
    pushes the filter down below the aggregation.
    """
    return filter_active_totals(window_totals(events, end_date, days), advertisers)


def sliding_totals(
    events: DataFrame,
    start_date: date | None = None,
    end_date: date | None = None,
    days: int | Column = WINDOW_DAYS,
    keys: Sequence[str] = PRODUCT_KEY,
    together: Sequence[str] = (),
) -> DataFrame:
    """Compute trailing-window totals per key for each date, optionally from ``start_date`` to ``end_date``.

    The output ``date`` is the window end, and empty windows are omitted. Instead of being replicated into
    every window, an event emits a positive delta on the day it enters and a negative delta on the day it expires.
    A running sum gives the totals. Each key has at most one net delta per date, so window partitions stay small.
    Output rows with the same values for the ``together`` keys are colocated in one partition.
    """
    count_cols = get_count_columns(events)
    start, end = (
        F.lit(day and day.isoformat()).cast("date") for day in (start_date, end_date)
    )
    not_after_end = F.col("date") <= end if end_date else F.col("date").isNotNull()
    in_range = (
        not_after_end & (F.col("date") >= F.date_sub(start, days))
        if start_date
        else not_after_end
    )
    window_entry = F.struct(
        F.greatest("date", start).alias("date"), F.lit(1).alias("sign")
    )
    window_exit = F.struct(
        F.date_add("date", days + 1).alias("date"), F.lit(-1).alias("sign")
    )
    deltas = (
        events.where(in_range)
        .select(*keys, *count_cols, F.inline(F.array(window_entry, window_exit)))
        .where(not_after_end)
        .withColumns({name: F.col(name) * F.col("sign") for name in count_cols})
    )
    date_window = partition_window(*keys).orderBy("date")
    valid_until = F.coalesce(F.date_sub(F.lead("date").over(date_window), 1), end)
    daily_deltas = totals(deltas, [*keys, "date"])
    return (
        (daily_deltas.repartition(*together) if together else daily_deltas)
        .withColumns(
            {
                "until": valid_until,
                **{name: F.sum(name).over(date_window) for name in count_cols},
            }
        )
        .where(has_positive_count(events))
        .select(
            F.explode(F.sequence("date", "until")).alias("date"), *keys, *count_cols
        )
    )


def sort_by_date(log: DataFrame) -> DataFrame:
    """Sort a log globally by ascending date, with null dates last.

    A date too large for one task is split across range partitions, even if its rows are identical. Rows are
    clustered by advertiser to improve shuffle compression.
    """
    date_order = F.asc_nulls_last("date")
    tiebreakers = F.hash(*ADVERTISER_KEY), F.hash(*log.columns), F.spark_partition_id()
    partitioned = sort_partitions_by_product(log).repartitionByRange(
        estimate_num_partitions(log), date_order, *tiebreakers
    )
    return partitioned.sortWithinPartitions(date_order)


def union_datasets(**tables: DataFrame) -> DataFrame:
    """Union the tables, prepending a ``dataset`` column with each table's name. Missing columns are null."""
    tagged_dfs = [
        df.select(F.lit(name).alias("dataset"), "*") for name, df in tables.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def get_count_columns(events: DataFrame) -> list[str]:
    """Return the names of the count columns present in ``events``."""
    return [name for name in COUNT_COLUMNS if name in events.columns]


def has_positive_count(events: DataFrame) -> Column:
    """Return a predicate that is true when any count column in ``events`` is positive."""
    return F.greatest(F.lit(0), *get_count_columns(events)) > 0


def _events_by_type(log: DataFrame, **event_types: str) -> DataFrame:
    count_exprs = [
        (F.col("type") == value).cast("long").alias(name)
        for name, value in event_types.items()
    ]
    return log.where(F.col("type").isin(*event_types.values())).select(
        *PRODUCT_DAY_KEY, *count_exprs
    )

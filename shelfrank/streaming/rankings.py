"""Streaming jobs that incrementally update rankings from the event logs."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.constants import LIST_LENGTH, WINDOW_DAYS
from shelfrank.operators.events import (
    daily_counts,
    filter_active_lists,
    union_log_events,
    view_events,
    window_totals,
)
from shelfrank.operators.merges import latest_per_key
from shelfrank.operators.models import rank_both
from shelfrank.operators.ranking import top_k
from shelfrank.operators.skew import join_lookup
from shelfrank.schemas import (
    ADVERTISER_KEY,
    COUNT_COLUMNS,
    DATE,
    INT,
    LONG,
    PRODUCT_KEY,
    PRODUCT_DAY_KEY,
    TEXT,
    build_schema,
)
from shelfrank.sources.store import open_store
from shelfrank.sources.table import ProgressMarkers, Table
from shelfrank.streaming.job import StreamJob

LEADERS = build_schema(
    date=DATE, advertiser_id=TEXT, product_id=TEXT, product_views=LONG, ranking=INT
)

_TOTALS = build_schema(
    bucket=INT,
    advertiser_id=TEXT,
    product_id=TEXT,
    **dict.fromkeys(COUNT_COLUMNS, LONG),
)
_LISTS = build_schema(
    bucket=INT, advertiser_id=TEXT, product_id=TEXT, ranking=INT, model=TEXT
)


def daily_leaders(views: DataFrame, path: str, k: int = LIST_LENGTH) -> StreamJob:
    """Build a job that maintains each advertiser's ``k`` most viewed products per day, including late-arriving views.

    The streaming aggregation tracks every product's total count and emits updated rows. Counts only increase, so the
    new top ``k`` comes from the previous top ``k`` and the updated products, and a product that dropped out can re-enter.
    """
    leaderboard = Table(views.sparkSession, path, LEADERS)

    def rerank(leaders: DataFrame, updates: DataFrame) -> DataFrame:
        candidates = leaders.drop("ranking").unionByName(updates)
        counts = candidates.groupBy(*PRODUCT_DAY_KEY).agg(
            F.max("product_views").alias("product_views")
        )
        return top_k(counts, ["date", *ADVERTISER_KEY], "product_views", k)

    view_counts = daily_counts(view_events(views))
    return StreamJob(
        view_counts,
        leaderboard,
        lambda updates, marks: leaderboard.merge(updates, rerank, marks),
        "update",
    )


def build_rankings_job(
    views: DataFrame,
    ads: DataFrame,
    advertisers: DataFrame,
    store_path: str,
    run_date: date,
    days: int = WINDOW_DAYS,
    k: int = LIST_LENGTH,
    num_buckets: int = 32,
) -> StreamJob:
    """Build a job that republishes ``run_date`` after each micro-batch, matching a batch run on the data so far.

    The streaming aggregation tracks the window totals and emits updated rows. A CTR can decrease, letting any other
    product into the top ``k``, so totals and lists are also stored in tables next to the checkpoint, bucketed by
    advertiser. Each batch reads only the affected buckets and reranks only the affected advertisers.
    ``num_buckets`` must not change after the first run.
    """
    spark = views.sparkSession
    job_name = f"rankings-{run_date}"
    store = open_store(spark, store_path)
    totals_table = Table(
        spark,
        f"{store.path}/checkpoints/{job_name}-totals",
        _TOTALS,
        partition_by="bucket",
    )
    lists_table = Table(
        spark,
        f"{store.path}/checkpoints/{job_name}-lists",
        _LISTS,
        partition_by="bucket",
    )

    def republish(updates: DataFrame, marks: ProgressMarkers) -> None:
        totals_table.merge(updates, partial(latest_per_key, keys=PRODUCT_KEY), marks)
        affected_buckets = totals_table.partitions_of(updates)
        affected_advertisers = updates.select(*ADVERTISER_KEY).distinct()
        updated_lists = rank_both(
            join_lookup(
                totals_table.read(affected_buckets),
                affected_advertisers,
                ADVERTISER_KEY,
                "left_semi",
            ),
            k,
        )
        unchanged_lists = lists_table.read(affected_buckets).join(
            affected_advertisers, list(ADVERTISER_KEY), "left_anti"
        )
        lists_table.replace(
            unchanged_lists.unionByName(updated_lists.select(_LISTS.names)),
            affected_buckets,
            marks,
        )
        store.replace(
            filter_active_lists(lists_table.read(), advertisers).withColumn(
                "date", F.lit(run_date)
            ),
            marks=marks,
        )
        totals_table.expire()
        lists_table.expire()

    totals = window_totals(union_log_events(views, ads), run_date, days)
    bucketed_totals = totals.withColumn(
        "bucket", F.pmod(F.hash(*ADVERTISER_KEY), F.lit(num_buckets))
    )
    return StreamJob(bucketed_totals, store, republish, "update", name=job_name)

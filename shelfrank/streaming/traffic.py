"""Streaming traffic metrics computed from the event logs."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.constants import WINDOW_DAYS
from shelfrank.functions.nulls import all_not_null
from shelfrank.functions.rates import ctr
from shelfrank.operators.events import (
    ad_events,
    daily_counts,
    union_log_events,
    sliding_totals,
    totals,
)
from shelfrank.operators.merges import add_up, latest_per_key
from shelfrank.schemas import (
    ADVERTISER_KEY,
    DATE,
    DOUBLE,
    LONG,
    PRODUCT_KEY,
    PRODUCT_DAY_KEY,
    TEXT,
    build_schema,
)
from shelfrank.sources.table import ProgressMarkers, Table
from shelfrank.streaming.job import StreamJob

SLIDING_CTR_SCHEMA = build_schema(
    advertiser_id=TEXT, window_end=DATE, impressions=LONG, clicks=LONG, ctr=DOUBLE
)
CLICKS_WITH_VIEWS_SCHEMA = build_schema(
    advertiser_id=TEXT, product_id=TEXT, date=DATE, clicks=LONG, following_views=LONG
)
REGISTRY_SCHEMA = build_schema(
    advertiser_id=TEXT,
    product_id=TEXT,
    first_seen=DATE,
    last_seen=DATE,
    seen_days=LONG,
    product_views=LONG,
)


def sliding_ctr(ads: DataFrame, path: str, days: int = WINDOW_DAYS) -> StreamJob:
    """Maintain each advertiser's CTR over the trailing window ending on each calendar day.

    A sliding ``window()`` would copy every event into each of its windows. Instead, each batch is aggregated
    per advertiser and window with a running sum, and the results are added to the stored totals.
    """
    table = Table(ads.sparkSession, path, SLIDING_CTR_SCHEMA, partition_by="window_end")

    def merge_totals(stored_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return add_up(
            stored_df.drop("ctr"), updates_df, [*ADVERTISER_KEY, "window_end"]
        ).withColumn("ctr", ctr())

    def aggregate_windows(batch_df: DataFrame) -> DataFrame:
        daily_df = totals(batch_df, ["date", *ADVERTISER_KEY])
        return sliding_totals(
            daily_df, days=days, keys=ADVERTISER_KEY
        ).withColumnRenamed("date", "window_end")

    return StreamJob(
        ad_events(ads),
        table,
        lambda df, markers: table.merge(df, merge_totals, markers),
        prepare=aggregate_windows,
    )


def clicks_with_views(ads: DataFrame, views: DataFrame, path: str) -> StreamJob:
    """For each product and date with clicks, count the views on that date and the next.

    A stream-stream join would keep every event in state and pair each click with each view. Instead, each view
    is attributed to its own date and the previous one, and both streams are unioned into one running count.
    """
    table = Table(ads.sparkSession, path, CLICKS_WITH_VIEWS_SCHEMA)
    attributed_views = views.withColumn(
        "date", F.explode(F.array(F.col("date"), F.date_sub("date", 1)))
    )
    events = (
        union_log_events(attributed_views, ads)
        .where(F.col("impressions") == 0)
        .drop("impressions")
    )
    clicked_df = (
        daily_counts(events)
        .where("clicks > 0")
        .withColumnRenamed("product_views", "following_views")
    )
    upsert = partial(latest_per_key, keys=PRODUCT_DAY_KEY)
    return StreamJob(
        clicked_df,
        table,
        lambda updates_df, markers: table.merge(updates_df, upsert, markers),
        "update",
    )


def product_registry(views: DataFrame, path: str) -> StreamJob:
    """Maintain each product's first and last seen dates, distinct date count and view count.

    The state holds a product's distinct dates rather than its views, so the number of days bounds its size. The
    table is partitioned by ``last_seen``, so inactive products stay in partitions that are no longer rewritten.
    """
    table = Table(views.sparkSession, path, REGISTRY_SCHEMA, partition_by="last_seen")
    products = (
        views.where(all_not_null(PRODUCT_DAY_KEY))
        .groupBy(*PRODUCT_KEY)
        .agg(
            F.min("date").alias("first_seen"),
            F.max("date").alias("last_seen"),
            F.collect_set("date").alias("dates"),
            F.count("*").alias("product_views"),
        )
        .withColumn("seen_days", F.size("dates"))
    )

    def upsert(batch_df: DataFrame, markers: ProgressMarkers) -> None:
        version = table.version()
        updates_df = batch_df.drop("dates")
        # A product's stored row can only be in the partition for one of the dates it was seen.
        candidate_partitions = table.partitions_of(
            batch_df.select(F.explode("dates").alias("last_seen"))
        )
        stale_df = table.read(candidate_partitions, version).join(
            updates_df, list(PRODUCT_KEY), "left_semi"
        )
        affected_partitions = table.partitions_of(stale_df.unionByName(updates_df))
        table.replace(
            latest_per_key(
                table.read(affected_partitions, version), updates_df, PRODUCT_KEY
            ),
            affected_partitions,
            markers,
            version,
        )

    return StreamJob(products, table, upsert, "update")

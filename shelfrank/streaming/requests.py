"""Streaming jobs over the lookup service's access log. Requests are deduplicated however late they arrive."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.functions.nulls import all_not_null
from shelfrank.operators.lookups import answerable, count_hourly_failures
from shelfrank.operators.merges import add_up
from shelfrank.schemas import ADVERTISER_KEY, DATE, LONG, TEXT, TIME, build_schema
from shelfrank.sources.table import ProgressMarkers, Table
from shelfrank.streaming.job import StreamJob
from shelfrank.workspace import materialize

SESSION_GAP = timedelta(minutes=30)

HEALTH_SCHEMA = build_schema(
    hour_start=TIME, endpoint=TEXT, requests=LONG, not_found=LONG
)
SESSIONS_SCHEMA = build_schema(
    advertiser_id=TEXT, first_at=TIME, last_at=TIME, requests=LONG, end_date=DATE
)


def request_health(requests: DataFrame, store: DataFrame, path: str) -> StreamJob:
    """Count total and not-found requests per hour and endpoint, using the current snapshot of the store."""
    table = Table(requests.sparkSession, path, HEALTH_SCHEMA, partition_by=None)
    answerable_df = materialize(answerable(store), "answerable")
    merge_counts = partial(add_up, keys=["hour_start", "endpoint"])
    return StreamJob(
        requests.dropDuplicates(["request_id"]),
        table,
        lambda hourly_df, markers: table.merge(hourly_df, merge_counts, markers),
        prepare=lambda batch_df: count_hourly_failures(batch_df, answerable_df),
    )


def request_sessions(
    requests: DataFrame, path: str, gap: timedelta = SESSION_GAP
) -> StreamJob:
    """Sessionize each advertiser's requests, starting a new session after inactivity longer than ``gap``.

    A late request can merge two stored sessions, which ``session_window`` could only do by emitting all
    sessions after every batch. The table is partitioned by session end date, so a batch rewrites only
    the partitions recent enough to hold a session that could merge with its earliest request.
    """
    table = Table(requests.sparkSession, path, SESSIONS_SCHEMA, partition_by="end_date")

    def upsert_sessions(partial_sessions: DataFrame, markers: ProgressMarkers) -> None:
        version = table.version()
        cutoff_date = partial_sessions.agg(
            (F.min("first_at") - F.lit(gap)).cast("date")
        ).first()[0]
        open_dates = [
            day
            for day in version.dates()
            if cutoff_date is not None and day >= cutoff_date
        ]
        sessions = merge_partial_sessions(
            table.read(open_dates, version)
            .drop("end_date")
            .unionByName(partial_sessions),
            gap,
        )
        table.replace(
            sessions.withColumn("end_date", F.col("last_at").cast("date")),
            open_dates,
            markers,
            version,
        )

    attributed_df = requests.where(all_not_null(ADVERTISER_KEY)).dropDuplicates(
        ["request_id"]
    )
    return StreamJob(
        attributed_df, table, upsert_sessions, prepare=partial(session_pieces, gap=gap)
    )


def session_pieces(requests: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate requests into one partial session per advertiser and time bucket of length ``gap``.

    Requests in the same bucket always share a session, so even the busiest advertiser produces few rows.
    """
    requested_at = F.col("requested_at")
    time_bucket = F.call_function(
        "div", requested_at - F.lit("0001-01-01").cast("timestamp_ntz"), F.lit(gap)
    ).alias("slot")
    return (
        requests.groupBy(*ADVERTISER_KEY, time_bucket)
        .agg(
            F.min(requested_at).alias("first_at"),
            F.max(requested_at).alias("last_at"),
            F.count("*").alias("requests"),
        )
        .drop("slot")
    )


def merge_partial_sessions(partial_sessions: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each advertiser's partial sessions that overlap or are at most ``gap`` apart."""
    advertiser_window = Window.partitionBy(*ADVERTISER_KEY).orderBy(
        "first_at", "last_at"
    )
    max_previous_end = F.max("last_at").over(
        advertiser_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions.withColumn(
            "after_pause", F.col("first_at") > max_previous_end + F.lit(gap)
        )
        .withColumn("session", F.count_if("after_pause").over(advertiser_window))
        .groupBy(*ADVERTISER_KEY, "session")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("requests").alias("requests"),
        )
        .drop("session")
    )

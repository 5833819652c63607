"""Streaming ingestion of ad events and uploaded files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.events import make_active_filter
from shelfrank.schemas import DATE, LONG, TEXT, TIME, build_schema
from shelfrank.sources import uploads as csv_uploads
from shelfrank.sources.table import ProgressMarkers, Table
from shelfrank.streaming.job import StreamJob

UPLOAD_STATS_SCHEMA = build_schema(
    dataset=TEXT, date=DATE, lines=LONG, files=LONG, last_upload=TIME
)

_WRITERS_PER_DATE = 8


def active_events(events: DataFrame, advertisers: DataFrame, path: str) -> StreamJob:
    """Build a job that appends active advertisers' events, unchanged, to a date-partitioned table."""
    table = Table(
        events.sparkSession, path, events.schema, arrange=_repartition_by_salted_date
    )
    filter_active = make_active_filter(advertisers)

    def append_batch(batch_df: DataFrame, marks: ProgressMarkers) -> None:
        table.append(filter_active(batch_df), marks)

    return StreamJob(events, table, append_batch, prepare=None)


def upload_tally(uploads: DataFrame, path: str, quarantine_path: str) -> StreamJob:
    """Build a job that counts uploaded lines and files per log and event date, and quarantines invalid lines.

    Each file arrives in full and exactly once, so distinct file counts are additive across batches.
    """
    stats_table = Table(
        uploads.sparkSession, path, UPLOAD_STATS_SCHEMA, partition_by=None
    )
    quarantine_table = Table(
        uploads.sparkSession,
        quarantine_path,
        csv_uploads.QUARANTINE_SCHEMA,
        partition_by=None,
    )
    is_missing_date = (F.col("status") == csv_uploads.STATUS_OK) & F.isnull("date")
    lines = csv_uploads.parse_lines(csv_uploads.filter_log_uploads(uploads)).withColumn(
        "status", F.when(is_missing_date, "no_date").otherwise(F.col("status"))
    )

    def process_batch(batch_df: DataFrame, marks: ProgressMarkers) -> None:
        quarantine_table.append(csv_uploads.get_rejected_rows(batch_df), marks)
        file_stats = (
            batch_df.where(F.col("status") == csv_uploads.STATUS_OK)
            .groupBy("dataset", "date", "object_key")
            .agg(
                F.count("*").alias("lines"),
                F.lit(1).alias("files"),
                F.max("uploaded_at").alias("last_upload"),
            )
            .drop("object_key")
        )
        stats_table.merge(file_stats, _merge_upload_stats, marks)

    return StreamJob(lines, stats_table, process_batch)


def _repartition_by_salted_date(events: DataFrame) -> DataFrame:
    """Salt each date across several writers up front, since batches are skewed toward the current date."""
    salted_events = events.withColumn(
        "writer", F.spark_partition_id() % _WRITERS_PER_DATE
    )
    return salted_events.hint("rebalance", "date", "writer").drop("writer")


def _merge_upload_stats(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    return (
        stored.unionByName(arrived)
        .groupBy("dataset", "date")
        .agg(
            F.sum("lines").alias("lines"),
            F.sum("files").alias("files"),
            F.max("last_upload").alias("last_upload"),
        )
    )

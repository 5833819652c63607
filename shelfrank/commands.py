"""CLI commands. Each public function becomes a subcommand, with its parameters as options."""

import json
from datetime import date
from inspect import signature
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shelfrank.constants import HISTORY_DAYS, LIST_LENGTH, WINDOW_DAYS
from shelfrank.errors import ShelfrankError
from shelfrank.functions.text import to_json_record
from shelfrank.operators import lookups, merges
from shelfrank.plans import best_picks, exports, retention, serving
from shelfrank.plans import daily as daily_plans
from shelfrank.plans import publish as publish_plans
from shelfrank.plans.counts import DailyCounts, WindowTotals
from shelfrank.plans.incremental import run_daily_incrementally
from shelfrank.plans.ingest import LogTables, load_dump
from shelfrank.plans.republish import republish as republish_dates
from shelfrank.plans.staged_run import StagedRun
from shelfrank.queries import catalog
from shelfrank.sources.database import Database
from shelfrank.sources.inputs import Inputs
from shelfrank.sources.stages import write_stage
from shelfrank.sources.store import open_store, read_recent
from shelfrank.sources.table import Table
from shelfrank.sources.uploads import read_upload_folder
from shelfrank.streaming import ingest, rankings, requests, traffic

STREAM_JOBS = {
    "active-ads": lambda inputs, path: ingest.active_events(
        inputs.stream("ads_views"), inputs["advertiser_ids"], path
    ),
    "upload-tally": lambda inputs, path: ingest.upload_tally(
        inputs.stream("csv_objects"), f"{path}/tally", f"{path}/quarantine"
    ),
    "daily-leaders": lambda inputs, path: rankings.daily_leaders(
        inputs.stream("product_views"), path
    ),
    "sliding-ctr": lambda inputs, path: traffic.sliding_ctr(
        inputs.stream("ads_views"), path
    ),
    "clicks-with-views": lambda inputs, path: traffic.clicks_with_views(
        inputs.stream("ads_views"), inputs.stream("product_views"), path
    ),
    "product-registry": lambda inputs, path: traffic.product_registry(
        inputs.stream("product_views"), path
    ),
    "request-health": lambda inputs, path: requests.request_health(
        inputs.stream("api_requests"), inputs["recommendations"], path
    ),
    "request-sessions": lambda inputs, path: requests.request_sessions(
        inputs.stream("api_requests"), path
    ),
}


def daily(
    inputs: Inputs,
    store: str,
    run_date: date,
    window_end: date | str | None = None,
    days: int = WINDOW_DAYS,
    k: int = LIST_LENGTH,
) -> None:
    """Compute rankings for both models and overwrite the run date in the store."""
    daily_plans.run_daily(inputs, store, run_date, window_end, days, k)


def daily_incremental(
    inputs: Inputs,
    counts: str,
    store: str,
    run_date: date,
    days: int = WINDOW_DAYS,
    k: int = LIST_LENGTH,
) -> None:
    """Run the daily job incrementally from stored counts, reading only new log files."""
    run_daily_incrementally(inputs, counts, store, run_date, days, k)


def daily_from_csv(
    spark: SparkSession,
    uploads: str,
    store: str,
    quarantine: str,
    run_date: date,
    strict: bool = False,
) -> None:
    """Run the daily job on a directory of uploaded CSV files."""
    daily_plans.run_daily_from_uploads(
        read_upload_folder(spark, uploads), store, quarantine, run_date, strict
    )


def staged_run(
    inputs: Inputs, stages: str, store: str, run_date: date, task: str | None = None
) -> None:
    """Run one task of the daily job, or resume all unfinished tasks."""
    run = StagedRun(inputs, stages, store, run_date)
    if task:
        run.run(task)
    else:
        run.resume()


def backfill(
    inputs: Inputs,
    store: str,
    first: date,
    last: date,
    days: int = WINDOW_DAYS,
    k: int = LIST_LENGTH,
) -> None:
    """Compute and publish every run date in a range."""
    daily_plans.backfill(inputs, store, first, last, days, k)


def catch_up(
    inputs: Inputs,
    store: str,
    first: date,
    last: date,
    days: int = WINDOW_DAYS,
    k: int = LIST_LENGTH,
) -> None:
    """Compute and publish the run dates in a range that are missing from the store."""
    daily_plans.catch_up(inputs, store, first, last, days, k)


def republish(
    inputs: Inputs, store: str, first: date, last: date, output: str | None = None
) -> None:
    """Republish the run dates affected by late events, optionally saving the changed positions."""
    changes = republish_dates(
        _open_existing_store(inputs.spark, store),
        inputs.events(),
        inputs["late_events"],
        inputs["advertiser_ids"],
        daily_plans.date_range(first, last),
    )
    if output:
        write_stage(changes, output)


def best_snapshot(inputs: Inputs, output: str) -> None:
    """Overwrite the snapshot of each advertiser's all-time top product by views and by CTR."""
    best_picks.run_best_snapshot(inputs, output)


def append_picks(inputs: Inputs, output: str) -> None:
    """Append the most viewed product for each advertiser that has no pick yet."""
    best_picks.append_most_viewed(inputs, output)


def publish(spark: SparkSession, batch: str, store: str, mode: str = "replace") -> None:
    """Publish a Parquet batch: replace its dates, insert its new rows or upsert its lists."""
    publishers = {
        "replace": publish_plans.publish,
        "insert": publish_plans.insert_new,
        "upsert": publish_plans.upsert_lists,
    }
    publishers[mode](open_store(spark, store), spark.read.parquet(batch))


def rollback(spark: SparkSession, store: str, version: int) -> None:
    """Revert the publish that committed the given store version, preserving later commits."""
    _open_existing_store(spark, store).revert(version)


def check_batch(
    spark: SparkSession, batch: str, store: str, output: str | None = None
) -> None:
    """Preview how replacing a batch's dates would affect each list, without modifying the store."""
    _write_or_show(
        merges.preview_replacement(
            open_store(spark, store).read(), spark.read.parquet(batch)
        ),
        output,
    )


def purge(inputs: Inputs, store: str, archive: str, days: int = HISTORY_DAYS) -> None:
    """Drop inactive advertisers, archive dates older than the lookup window, and list unreferenced directories."""
    store_table = _open_existing_store(inputs.spark, store)
    retention.purge(
        store_table, open_store(inputs.spark, archive), inputs["advertiser_ids"], days
    )
    for folder in store_table.unused_folders():
        print(folder)


def compact(
    spark: SparkSession, table: str, file_bytes: int = retention.TARGET_FILE_BYTES
) -> None:
    """Compact a table's small files, then list unreferenced directories."""
    target_table = Table.find(spark, table)
    if target_table is None:
        raise ShelfrankError(f"there is no table at {table}")
    retention.compact_small_files(target_table, file_bytes)
    for folder in target_table.unused_folders():
        print(folder)


def publish_database(
    spark: SparkSession,
    batch: str,
    connection: str,
    quarantine: str,
    table: str = serving.TABLE,
) -> None:
    """Replace a Parquet batch's dates in a SQL table in one transaction. Rows with overlong values are quarantined."""
    quarantined = serving.publish_to_database(
        _open_database(spark, connection), spark.read.parquet(batch), table
    )
    write_stage(quarantined, quarantine)


def import_database(
    spark: SparkSession,
    connection: str,
    store: str,
    table: str = serving.TABLE,
    whole_dates: bool = False,
) -> None:
    """Overwrite the store with the contents of a SQL table."""
    serving.import_store(_open_database(spark, connection), store, table, whole_dates)


def lookup(spark: SparkSession, store: str, advertiser: str, model: str) -> None:
    """Print an advertiser's current list as JSON lines."""
    _print_records(
        lookups.get_current_list(
            read_recent(_open_existing_store(spark, store)), advertiser, model
        )
    )


def history(
    spark: SparkSession, store: str, advertiser: str, days: int = HISTORY_DAYS
) -> None:
    """Print an advertiser's recent rankings as JSON lines."""
    _print_records(
        lookups.history(
            read_recent(_open_existing_store(spark, store), days), advertiser, days
        )
    )


def stats(
    spark: SparkSession, store: str, output: str, days: int = HISTORY_DAYS
) -> None:
    """Write the three sections of the statistics response as JSON lines."""
    exports.export_stats(_open_existing_store(spark, store).read(), output, days)


def export_responses(spark: SparkSession, store: str, output: str) -> None:
    """Export the JSON response body of every current lookup for caching."""
    exports.export_responses(read_recent(_open_existing_store(spark, store)), output)


def export_csv(inputs: Inputs, output: str) -> None:
    """Write the advertiser list and both logs as CSV."""
    exports.export_csv(inputs, output)


def ingest_csv(
    spark: SparkSession,
    uploads: str,
    output: str,
    strict: bool = False,
    since: date | None = None,
) -> None:
    """Load new CSV logs from a directory into typed tables."""
    LogTables(spark, output).load(read_upload_folder(spark, uploads, since), strict)


def load_csv_dump(spark: SparkSession, file: str, dataset: str, output: str) -> None:
    """Overwrite a log's typed table from a single CSV dump of its full history."""
    load_dump(spark, file, dataset, output)


def count_daily(inputs: Inputs, output: str) -> None:
    """Rebuild the daily counts table from the logs."""
    DailyCounts(inputs.spark, output).rebuild(inputs.events())


def merge_late(inputs: Inputs, output: str, delivery: str) -> None:
    """Merge late events into the daily counts table, unless this delivery has already been applied."""
    DailyCounts(inputs.spark, output).merge_delivery(delivery, inputs["late_events"])


def window_totals(
    inputs: Inputs, output: str, run_date: date, rebuild: bool = False
) -> None:
    """Advance the saved window totals to the run date, or rebuild them."""
    state = WindowTotals(inputs.spark, output)
    (state.build if rebuild else state.advance)(inputs.events(), run_date)


def stream(inputs: Inputs, job: str, output: str, interval: str | None = None) -> None:
    """Stream the inputs into a table, resuming from the last checkpoint for this output."""
    STREAM_JOBS[job](inputs, output).start(interval).awaitTermination()


def stream_rankings(
    inputs: Inputs, store: str, run_date: date, interval: str | None = None
) -> None:
    """Stream both logs and keep the run date's published lists up to date."""
    views = inputs.stream("product_views")
    ads = inputs.stream("ads_views")
    job = rankings.build_rankings_job(
        views, ads, inputs["advertiser_ids"], store, run_date
    )
    job.start(interval).awaitTermination()


def query(
    spark: SparkSession,
    name: str,
    data: str,
    output: str | None = None,
    run_date: date | None = None,
    first: date | None = None,
    last: date | None = None,
) -> None:
    """Run a built-in query on a directory of Parquet tables, and save the result or show its first rows."""
    query_fn = catalog().get(name)
    if query_fn is None:
        raise ShelfrankError(f"there is no query {name}; list-queries shows them all")
    date_args = {
        key: day
        for key, day in {"run_date": run_date, "first": first, "last": last}.items()
        if day
    }
    if unknown_args := date_args.keys() - signature(query_fn).parameters.keys():
        raise ShelfrankError(f"{name} takes no {' or '.join(sorted(unknown_args))}")
    _write_or_show(query_fn(spark, data, **date_args), output)


def list_queries() -> None:
    """Print the name and description of every built-in query."""
    for name, query_fn in catalog().items():
        print(f"{name}: {query_fn.__doc__.splitlines()[0]}")


def _open_existing_store(spark: SparkSession, path: str) -> Table:
    store = open_store(spark, path)
    if store.version().number == 0:
        raise ShelfrankError(f"there is no store at {path}")
    return store


def _open_database(spark: SparkSession, connection: str) -> Database:
    properties = json.loads(Path(connection).read_text())
    return Database(spark, properties.pop("url"), properties)


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        write_stage(rows, output)
    else:
        rows.show(truncate=False)


def _print_records(rows: DataFrame) -> None:
    for (record,) in rows.select(to_json_record("*")).toLocalIterator():
        print(record)

"""End-to-end pipeline runs, from the event logs to a store."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators.events import union_datasets
from shelfrank.plans import best_picks, daily
from shelfrank.plans.incremental import run_daily_incrementally
from shelfrank.plans.republish import republish
from shelfrank.plans.staged_run import StagedRun, stage_active_logs
from shelfrank.queries.defaults import (
    FIRST_RUN_DATE,
    RUN_DATE,
    WEEK_BEFORE_RUN,
    create_scratch_store,
)
from shelfrank.schemas import ADS_VIEWS_SCHEMA, LOG_SCHEMAS
from shelfrank.sources.inputs import Inputs
from shelfrank.sources.store import open_store
from shelfrank.workspace import new_scratch_path


def daily_recommendations(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the daily pipeline against a copy of the store and return the full updated store."""
    inputs = Inputs(spark, data_dir)
    return daily.run_daily(inputs, create_scratch_store(inputs).path, run_date)


def first_daily_run(
    spark: SparkSession, data_dir: str, run_date: date = FIRST_RUN_DATE
) -> DataFrame:
    """Run the daily pipeline as an initial load that creates the store."""
    return daily.run_daily(
        Inputs(spark, data_dir), new_scratch_path(spark, "store"), run_date
    )


def incremental_daily_run(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Run the daily pipeline from stored daily counts, reading only log files added since the last run."""
    base_dir = output or new_scratch_path(spark, "incremental-run")
    return run_daily_incrementally(
        Inputs(spark, data_dir), f"{base_dir}/counts", f"{base_dir}/store", run_date
    )


def daily_run_from_csv(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the daily pipeline on the uploaded CSV files, quarantining invalid lines."""
    base_dir = new_scratch_path(spark, "csv-run")
    uploads_df = Inputs(spark, data_dir)["csv_objects"]
    return daily.run_daily_from_uploads(
        uploads_df, f"{base_dir}/store", f"{base_dir}/quarantine", run_date
    )


def daily_run_resumed(
    spark: SparkSession, data_dir: str, run_date: date = date(2023, 6, 1)
) -> DataFrame:
    """Run the staged daily pipeline, stop after the first ranking task, then resume from the stage outputs."""
    base_dir = new_scratch_path(spark, "staged-run")
    run = StagedRun(
        Inputs(spark, data_dir), f"{base_dir}/stages", f"{base_dir}/store", run_date
    )
    run.resume(stop_after="rank_views")
    run.resume()
    return run.store.read()


def filter_active_logs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the load task: filter both logs to active advertisers, stage them and read them back."""
    inputs = Inputs(spark, data_dir)
    logs = {name: inputs[name] for name in LOG_SCHEMAS}
    staged_logs = stage_active_logs(
        logs, inputs["advertiser_ids"], output or new_scratch_path(spark, "active-logs")
    )
    return union_datasets(**staged_logs).select("dataset", *ADS_VIEWS_SCHEMA.names)


def backfill_recommendations(
    spark: SparkSession,
    data_dir: str,
    start_date: date = FIRST_RUN_DATE,
    end_date: date = RUN_DATE,
) -> DataFrame:
    """Backfill both models' recommendations for a date range into a new store and read them back."""
    return daily.backfill(
        Inputs(spark, data_dir), new_scratch_path(spark, "store"), start_date, end_date
    )


def catch_up_missing_dates(
    spark: SparkSession,
    data_dir: str,
    start_date: date = FIRST_RUN_DATE,
    end_date: date = date(2023, 6, 2),
) -> DataFrame:
    """Backfill dates missed during an outage into a copy of the store and return the inserted rows."""
    inputs = Inputs(spark, data_dir)
    return daily.catch_up(
        inputs, create_scratch_store(inputs).path, start_date, end_date
    )


def republish_after_late_events(
    spark: SparkSession,
    data_dir: str,
    start_date: date = WEEK_BEFORE_RUN,
    end_date: date = RUN_DATE,
) -> DataFrame:
    """Backfill a date range, republish it with late-arriving events and return the changed rank positions."""
    inputs = Inputs(spark, data_dir)
    store = open_store(spark, new_scratch_path(spark, "store"))
    daily.backfill(inputs, store.path, start_date, end_date)
    run_dates = daily.date_range(start_date, end_date)
    return republish(
        store,
        inputs.events(),
        inputs["late_events"],
        inputs["advertiser_ids"],
        run_dates,
    )


def best_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an on-demand snapshot of each active advertiser's all-time best product per model."""
    return best_picks.run_best_snapshot(
        Inputs(spark, data_dir), new_scratch_path(spark, "snapshot")
    )


def append_best_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the most viewed products to a copy of ``best_picks`` without violating its primary key."""
    inputs = Inputs(spark, data_dir)
    target = best_picks.open_picks(spark, new_scratch_path(spark, "best-picks"))
    target.overwrite(inputs["best_picks"])
    return best_picks.append_most_viewed(inputs, target.path)

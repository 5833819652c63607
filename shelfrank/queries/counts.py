"""Pre-aggregated counts and their incremental updates."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.plans.counts import DailyCounts, WindowTotals
from shelfrank.plans.daily import date_range
from shelfrank.queries.defaults import RUN_DATE
from shelfrank.sources.inputs import Inputs
from shelfrank.workspace import new_scratch_path


def daily_product_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate both logs into a table of counts per date and product, and read it back."""
    daily_counts = DailyCounts(spark, output or new_scratch_path(spark, "daily-counts"))
    daily_counts.rebuild(Inputs(spark, data_dir).events())
    return daily_counts.read().drop("late_rows")


def merge_late_counts(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Merge two batches of late-arriving events, split at the run date, into the daily counts, then replay the first."""
    inputs = Inputs(spark, data_dir)
    daily_counts = DailyCounts(spark, new_scratch_path(spark, "daily-counts"))
    daily_counts.rebuild(inputs.events())
    late_df = inputs["late_events"]
    is_first_batch = F.col("received_at").cast("date") <= run_date
    batches = {
        "first": late_df.where(is_first_batch),
        "second": late_df.where(~is_first_batch),
    }
    for batch_id in ("first", "second", "first"):
        daily_counts.merge_delivery(batch_id, batches[batch_id])
    return daily_counts.read()


def advance_window_totals(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2023, 5, 29),
    end_date: date = RUN_DATE,
) -> DataFrame:
    """Build window totals for ``start_date`` and advance them to ``end_date``, saving the state after each day."""
    events_df = Inputs(spark, data_dir).events()
    window_totals = WindowTotals(spark, new_scratch_path(spark, "window-totals"))
    window_totals.build(events_df, start_date)
    for day in date_range(start_date + timedelta(1), end_date):
        window_totals.advance(events_df, day)
    return window_totals.read()

"""Incremental daily pipeline for logs that are too large to rescan the full window on every run."""

from datetime import date

from pyspark.sql import DataFrame

from shelfrank.constants import LIST_LENGTH, WINDOW_DAYS
from shelfrank.errors import ShelfrankError
from shelfrank.operators.events import union_log_events
from shelfrank.operators.models import recommend
from shelfrank.operators.spreading import use_small_input_splits
from shelfrank.plans.counts import DailyCounts, counts_in_ranges
from shelfrank.plans.publish import publish
from shelfrank.sources.inputs import Inputs
from shelfrank.sources.store import open_store
from shelfrank.streaming.job import StreamJob

_STREAM_NAME = "logs"


def run_daily_incrementally(
    inputs: Inputs,
    counts_path: str,
    store_path: str,
    run_date: date,
    days: int = WINDOW_DAYS,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Merge log files added since the last run into the daily counts, then rank and publish from those counts.

    Each log file is processed by only one run, and late rows are counted under their event date, so the results
    match ``run_daily``. Late deliveries may be merged into the same counts. Log files must be immutable, because
    rewritten files would be counted as new. Returns the stored rows for the run date.
    """
    counts = DailyCounts(inputs.spark, counts_path)
    version = counts.table.version()
    if version.folders and _STREAM_NAME not in version.marks:
        raise ShelfrankError(
            f"{counts_path} was counted in another way, so its log files would be counted twice"
        )
    stream = union_log_events(
        inputs.stream("product_views"), inputs.stream("ads_views")
    )
    with use_small_input_splits(inputs.spark):
        counts_df = StreamJob(
            stream,
            counts.table,
            counts.add,
            prepare=counts_in_ranges,
            name=_STREAM_NAME,
        ).catch_up()
    store = open_store(inputs.spark, store_path)
    publish(store, recommend(counts_df, inputs["advertiser_ids"], run_date, days, k))
    return store.read([run_date])

"""Daily pipeline from the event logs to the recommendation store, for a single date or a date range."""

from collections.abc import Sequence
from contextlib import suppress
from datetime import date, timedelta
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.constants import LIST_LENGTH, WINDOW_DAYS
from shelfrank.errors import ConcurrentUpdate
from shelfrank.operators.events import union_log_events
from shelfrank.operators.models import recommend, recommend_for_dates
from shelfrank.plans.publish import publish
from shelfrank.plans.retention import is_purged
from shelfrank.sources import uploads as csv_uploads
from shelfrank.sources.inputs import Inputs
from shelfrank.sources.stages import write_stage
from shelfrank.sources.store import open_staging, open_store
from shelfrank.workspace import materialize

TODAY = "today"


def run_daily(
    inputs: Inputs,
    store_path: str,
    run_date: date,
    window_end: date | str | None = None,
    days: int = WINDOW_DAYS,
    k: int = LIST_LENGTH,
    staging_path: str | None = None,
) -> DataFrame:
    """Rank with both models, stage the results, overwrite the run date's partition and return the store's rows.

    The window ends on ``window_end`` (a date or ``TODAY``), which defaults to the run date. Each staged batch
    overwrites the previous one. The default staging table, ``<store>/staging``, is safe for concurrent runs;
    ``staging_path`` is a plain directory that concurrent runs cannot share.
    """
    end = F.current_date() if window_end == TODAY else window_end
    store = open_store(inputs.spark, store_path).create()
    batch = recommend(inputs.events(), inputs["advertiser_ids"], run_date, days, k, end)
    if staging_path:
        publish(store, write_stage(batch, staging_path))
    else:
        # A batch is committed to the staging table only after it is published, so older versions are safe to expire.
        staging = open_staging(store)
        staging.overwrite(batch, before_commit=lambda staged: publish(store, staged))
        staging.expire()
    return store.read()


def run_daily_from_uploads(
    uploads: DataFrame,
    store_path: str,
    quarantine_path: str,
    run_date: date,
    strict: bool = False,
    days: int = WINDOW_DAYS,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Run the daily pipeline on uploaded CSV files and return the stored rows for the run date.

    Invalid files and lines are quarantined with a rejection reason. If ``strict``, a malformed date then raises
    ``MalformedInput`` before the store is modified.
    """
    lines = materialize(csv_uploads.parse_lines(uploads), "lines")
    write_stage(csv_uploads.get_rejected_rows(lines), quarantine_path)
    if strict:
        csv_uploads.require_valid_dates(lines)
    advertisers, views, ads = (
        csv_uploads.get_accepted_rows(lines, name)
        for name in ("advertiser_ids", "product_views", "ads_views")
    )
    store = open_store(uploads.sparkSession, store_path).create()
    publish(
        store, recommend(union_log_events(views, ads), advertisers, run_date, days, k)
    )
    return store.read([run_date])


def backfill(
    inputs: Inputs,
    store_path: str,
    start: date,
    end: date,
    days: int = WINDOW_DAYS,
    k: int = LIST_LENGTH,
    dates_per_commit: int = 92,
) -> DataFrame:
    """Compute and publish every run date from ``start`` to ``end``, and return their stored rows.

    The dates in each batch share a single scan. Committing in batches limits the work lost if the job is interrupted.
    """
    store = open_store(inputs.spark, store_path).create()
    run_dates = date_range(start, end)
    for batch_dates in batched(run_dates, dates_per_commit):
        publish(store, _build_recommendations(inputs, batch_dates, days, k))
    return store.read(run_dates)


def catch_up(
    inputs: Inputs,
    store_path: str,
    start: date,
    end: date,
    days: int = WINDOW_DAYS,
    k: int = LIST_LENGTH,
    dates_per_commit: int = 92,
) -> DataFrame:
    """Publish the run dates from ``start`` to ``end`` that are missing from the store, and return the added rows.

    Missing dates are derived from the store itself, so a restarted job resumes where it stopped. Purged dates
    are skipped, and dates published concurrently by another job are not overwritten.
    """
    store = open_store(inputs.spark, store_path).create()
    published = set()
    while True:
        version = store.version()
        completed = published.union(version.dates())
        missing = [
            day
            for day in date_range(start, end)
            if day not in completed and not is_purged(version, day)
        ]
        if not missing:
            return store.read(published)
        with suppress(ConcurrentUpdate):
            publish(
                store,
                _build_recommendations(inputs, missing[:dates_per_commit], days, k),
                version,
            )
            published.update(missing[:dates_per_commit])


def date_range(start: date, end: date) -> list[date]:
    """Return the dates from ``start`` to ``end``, inclusive."""
    return [start + timedelta(offset) for offset in range((end - start).days + 1)]


def _build_recommendations(
    inputs: Inputs, run_dates: Sequence[date], days: int, k: int
) -> DataFrame:
    return recommend_for_dates(
        inputs.events(), inputs["advertiser_ids"], run_dates, days, k
    ).hint("rebalance", "date")

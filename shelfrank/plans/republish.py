"""Reprocess published dates to account for late-arriving events."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.constants import LIST_LENGTH, WINDOW_DAYS
from shelfrank.operators.events import late_events
from shelfrank.operators.models import recommend_for_dates
from shelfrank.schemas import LIST_KEY
from shelfrank.sources.table import Table
from shelfrank.workspace import materialize


def republish(
    store: Table,
    events: DataFrame,
    late: DataFrame,
    advertisers: DataFrame,
    run_dates: Sequence[date],
    days: int = WINDOW_DAYS,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Recompute rankings for the run dates with late events included, overwriting only the partitions that changed.

    Returns the changed positions, each with its ``old_product_id`` and ``new_product_id``.
    """
    version = store.version()
    late_arrivals = late_events(late)
    all_events = events.select(late_arrivals.columns).unionByName(late_arrivals)
    recomputed = materialize(
        recommend_for_dates(all_events, advertisers, run_dates, days, k), "fresh-lists"
    )
    changes = materialize(
        changed_positions(store.read(run_dates, version), recomputed),
        "changed-positions",
    )
    changed_dates = store.partitions_of(changes)
    if changed_dates:
        replacement = recomputed.where(F.col("date").cast("string").isin(changed_dates))
        store.replace(replacement, changed_dates, based_on=version)
    return changes


def changed_positions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the list positions whose product differs between ``old`` and ``new``, or that exist on only one side."""
    return (
        old.withColumnRenamed("product_id", "old_product_id")
        .join(
            new.withColumnRenamed("product_id", "new_product_id"),
            [*LIST_KEY, "ranking"],
            "full",
        )
        .where(~F.col("old_product_id").eqNullSafe(F.col("new_product_id")))
    )

"""Pre-aggregated counts, updated incrementally for new dates and late events, so jobs need not rescan the raw logs."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.constants import WINDOW_DAYS
from shelfrank.errors import NotReady
from shelfrank.functions.dates import in_window
from shelfrank.functions.nulls import all_not_null
from shelfrank.operators.events import (
    has_positive_count,
    daily_counts,
    late_events,
    totals,
    window_totals,
)
from shelfrank.operators.merges import add_up
from shelfrank.operators.spreading import (
    sort_partitions_by_product,
    repartition_by_key_range,
    use_small_input_splits,
    estimate_num_partitions,
)
from shelfrank.schemas import (
    COUNT_COLUMNS,
    DATE,
    LONG,
    PRODUCT_KEY,
    PRODUCT_DAY_KEY,
    TEXT,
    build_schema,
)
from shelfrank.sources.table import ProgressMarkers, Table

_PRODUCT_COUNT_COLUMNS = {
    "advertiser_id": TEXT,
    "product_id": TEXT,
    **dict.fromkeys(COUNT_COLUMNS, LONG),
}


def counts_in_ranges(events: DataFrame) -> DataFrame:
    """Compute ``daily_counts`` in a single shuffle, range-partitioned and sorted by key for writing."""
    # Drop null keys first so they do not affect the range boundaries.
    valid_events = sort_partitions_by_product(
        events.where(all_not_null(PRODUCT_DAY_KEY))
    )
    return _sort_within_partitions(
        daily_counts(
            repartition_by_key_range(valid_events, estimate_num_partitions(events))
        )
    )


def _merge_counts_by_range(stored: DataFrame, additions: DataFrame) -> DataFrame:
    """Merge counts in a single shuffle. Stored rows are already sorted, so they compress well without re-sorting."""
    num_partitions = estimate_num_partitions(stored.unionByName(additions))
    return add_up(
        stored,
        sort_partitions_by_product(additions),
        PRODUCT_DAY_KEY,
        lambda df: repartition_by_key_range(df, num_partitions),
    )


def _sort_within_partitions(counts: DataFrame) -> DataFrame:
    return counts.sortWithinPartitions(*PRODUCT_DAY_KEY)


class DailyCounts:
    """Sorted, date-partitioned counts per date, advertiser and product, which support ranking over any window."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = build_schema(date=DATE, **_PRODUCT_COUNT_COLUMNS, late_rows=LONG)
        self.table = Table(
            spark, path, schema, arrange=_sort_within_partitions, codec="zstd"
        )

    def rebuild(self, events: DataFrame) -> None:
        """Overwrite the table with counts aggregated from ``events``. Late deliveries can then be merged again."""
        with use_small_input_splits(self.table.spark):
            self.table.overwrite(
                counts_in_ranges(events).withColumn("late_rows", F.lit(0))
            )

    def add(
        self, events: DataFrame, markers: ProgressMarkers, late: bool = False
    ) -> None:
        """Merge events into the daily counts, unless the table has already reached the progress markers."""
        additions = events.where(all_not_null(PRODUCT_DAY_KEY)).withColumn(
            "late_rows", F.lit(int(late))
        )
        with use_small_input_splits(self.table.spark):
            self.table.merge(additions, _merge_counts_by_range, markers)

    def merge_delivery(self, delivery_id: str, late: DataFrame) -> None:
        """Merge a delivery of late events, rewriting only the affected date partitions.

        The delivery ID is recorded in the same commit as the counts, which makes the merge idempotent.
        """
        if self.table.version().number == 0:
            raise NotReady(f"{self.table.path} has not been built yet")
        self.add(late_events(late), {f"delivery {delivery_id}": 1}, late=True)

    def read(self) -> DataFrame:
        """Return the counts in the event schema, plus a ``late_rows`` column counting the late rows included."""
        return self.table.read()


class WindowTotals:
    """Per-product totals over a trailing window that is advanced incrementally.

    The window's end date and length are committed with the totals, so they are available even if the table is empty.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = Table(
            spark,
            path,
            build_schema(**_PRODUCT_COUNT_COLUMNS, window_end=DATE),
            partition_by=None,
        )

    def build(self, events: DataFrame, end: date, days: int = WINDOW_DAYS) -> None:
        """Aggregate the full window ending on ``end``, overwriting any existing state."""
        counts = window_totals(events, end, days).withColumn("window_end", F.lit(end))
        self.table.overwrite(counts, {"end": end.toordinal(), "days": days})

    def advance(self, events: DataFrame, end: date) -> None:
        """Slide the window forward to ``end``, reading only the dates that enter or leave it.

        This is a no-op if the state has already reached ``end``. Late events for dates already in the window are
        missing from the totals, so rebuild the state after a late delivery. The advance fails if subtracting such
        events would produce a negative total.
        """
        version = self.table.version()
        if "end" not in version.marks:
            raise NotReady(f"{self.table.path} has not been built yet")
        slide_days = end.toordinal() - version.marks["end"]
        days = version.marks["days"]
        if slide_days <= 0:
            return
        is_entering = in_window(end, slide_days - 1)
        is_leaving = in_window(end - timedelta(days + 1), slide_days - 1)
        sign = is_entering.cast("int") - is_leaving.cast("int")
        deltas = events.where(is_entering | is_leaving).select(
            *PRODUCT_KEY, *[(F.col(c) * sign).alias(c) for c in COUNT_COLUMNS]
        )
        updated_totals = totals(
            self.table.read(version=version).drop("window_end").unionByName(deltas)
        )
        stale_state_error = F.raise_error(
            F.lit("events are leaving the window that never entered it; build it anew")
        )
        has_counts = F.when(F.least(*COUNT_COLUMNS) < 0, stale_state_error).otherwise(
            has_positive_count(updated_totals)
        )
        state = updated_totals.where(has_counts).withColumn("window_end", F.lit(end))
        self.table.replace(state, marks={"end": end.toordinal()}, based_on=version)

    def read(self) -> DataFrame:
        """Return the totals with their ``window_end``."""
        return self.table.read()

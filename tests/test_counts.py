"""Incrementally maintained counts match a full recomputation."""

import pytest
from pyspark.sql import functions as F

from shelfrank.errors import NotReady
from shelfrank.functions.dates import in_window
from shelfrank.operators.events import union_log_events, totals
from shelfrank.plans.counts import DailyCounts, WindowTotals
from shelfrank.schemas import ADS_VIEWS_SCHEMA, LATE_EVENTS_SCHEMA, PRODUCT_VIEWS_SCHEMA
from shelfrank.sources.files import Folder
from tests.support import (
    Stop,
    assert_rows,
    make_df,
    june,
    may,
    measured,
    collect_sorted_rows,
    generate_shuffled_views,
    stop,
)


def recompute_window_totals(events, window_end, days):
    return collect_sorted_rows(
        totals(events.where(in_window(window_end, days))).withColumn(
            "window_end", F.lit(window_end)
        )
    )


def test_late_batch_merge_is_idempotent_across_failure_and_retry(
    spark, tmp_path, monkeypatch
):
    views = make_df(
        spark, PRODUCT_VIEWS_SCHEMA, [("A", "p1", may(1)), ("A", "p1", may(2))]
    )
    events = union_log_events(views, make_df(spark, ADS_VIEWS_SCHEMA, []))
    late_events = make_df(
        spark,
        LATE_EVENTS_SCHEMA,
        [("A", "p1", "view", may(1), None), ("A", "p2", "click", may(3), None)],
    )
    expected = [
        (may(1), "A", "p1", 2, 0, 0, 1),
        (may(2), "A", "p1", 1, 0, 0, 0),
        (may(3), "A", "p2", 0, 0, 1, 1),
    ]
    counts = DailyCounts(spark, str(tmp_path))
    with pytest.raises(NotReady):
        counts.merge_delivery("monday", late_events)
    counts.rebuild(events)
    unaffected_dirs = counts.table.version().folders_of([may(2)])
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(Folder, "create_once", stop)
        counts.merge_delivery("monday", late_events)
    for _ in range(2):
        DailyCounts(spark, str(tmp_path)).merge_delivery("monday", late_events)
        assert_rows(counts.read(), expected)
    assert counts.table.version().folders_of([may(2)]) == unaffected_dirs

    counts.rebuild(events)
    assert counts.read().count() == 2
    counts.merge_delivery("monday", late_events)
    assert_rows(counts.read(), expected)


def test_advance_needs_only_dates_entering_and_leaving_window(spark, awkward, tmp_path):
    events = awkward.events()
    WindowTotals(spark, str(tmp_path)).build(events, may(31))
    for _ in range(2):
        state = WindowTotals(spark, str(tmp_path))
        state.advance(events.where(F.col("date").isin(may(1), june(1))), june(1))
        assert_rows(state.read(), recompute_window_totals(events, june(1), 30))


def test_advance_handles_skipped_days_and_empty_window(spark, awkward, tmp_path):
    events = awkward.events()
    state = WindowTotals(spark, str(tmp_path))
    with pytest.raises(NotReady):
        state.advance(events, may(2))
    state.build(events, may(2), days=3)
    for window_end in (may(4), may(14), may(31)):
        state.advance(events, window_end)
        assert_rows(state.read(), recompute_window_totals(events, window_end, 3))


def test_advance_rejects_negative_totals(spark, awkward, tmp_path):
    events = awkward.events()
    state = WindowTotals(spark, str(tmp_path))
    on_time_events = events.where(F.col("date") != may(1))
    state.build(on_time_events, may(31))
    with pytest.raises(Exception, match="never entered"):
        state.advance(events, june(1))
    assert_rows(state.read(), recompute_window_totals(on_time_events, may(31), 30))


def test_rebuild_and_merge_shuffle_each_row_once(spark, tmp_path):
    views = generate_shuffled_views(50, 20, 2)
    counts = DailyCounts(spark, str(tmp_path))
    late_events = make_df(
        spark,
        LATE_EVENTS_SCHEMA,
        [("A", "p1", "view", may(day), None) for day in (1, 2)],
    )
    with measured(spark) as rebuild_metrics:
        counts.rebuild(
            union_log_events(
                make_df(spark, PRODUCT_VIEWS_SCHEMA, views),
                make_df(spark, ADS_VIEWS_SCHEMA, []),
            )
        )
    with measured(spark) as merge_metrics:
        counts.merge_delivery("monday", late_events)
    assert max(rebuild_metrics.shuffled_rows, merge_metrics.shuffled_rows) < 1.1 * len(
        views
    )
    expected = [
        (day, advertiser, product, 1, 0, 0, 0) for advertiser, product, day in views
    ]
    assert_rows(
        counts.read(), expected + [(may(day), "A", "p1", 1, 0, 0, 1) for day in (1, 2)]
    )

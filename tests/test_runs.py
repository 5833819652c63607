"""Tests that pipeline runs are idempotent and resumable."""

from datetime import date, timedelta
from pathlib import Path

import pytest

from shelfrank.errors import MalformedInput, NotReady, ShelfrankError
from shelfrank.operators.models import recommend, recommend_for_dates
from shelfrank.plans import daily
from shelfrank.plans.best_picks import run_best_snapshot
from shelfrank.plans.counts import DailyCounts
from shelfrank.plans.incremental import run_daily_incrementally
from shelfrank.plans.republish import republish
from shelfrank.plans.staged_run import StagedRun
from shelfrank.schemas import LATE_EVENTS_SCHEMA, LOG_SCHEMAS
from shelfrank.sources.inputs import Inputs
from shelfrank.sources.store import open_store
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    assert_rows,
    make_df,
    may,
    collect_sorted_rows,
    stop,
    write_tables,
)


@pytest.fixture
def store(spark, tmp_path):
    return open_store(spark, str(tmp_path / "store"))


@pytest.fixture
def staged_run(awkward, store, tmp_path):
    return lambda run_date: StagedRun(
        awkward, str(tmp_path / "stages"), store.path, run_date
    )


@pytest.fixture
def with_views(spark, tmp_path):
    return lambda *views: Inputs(
        spark,
        write_tables(
            tmp_path / "inputs",
            advertiser_ids=[("A",)],
            product_views=views,
            ads_views=[],
        ),
    )


def test_daily_run_is_idempotent(spark, awkward, store, tmp_path):
    staging_path = str(tmp_path / "staging")
    daily.run_daily(awkward, store.path, may(30), staging_path=staging_path)
    first_run_rows = collect_sorted_rows(
        daily.run_daily(awkward, store.path, may(31), staging_path=staging_path)
    )
    assert_rows(daily.run_daily(awkward, store.path, may(31)), first_run_rows)
    assert {row[0] for row in first_run_rows} == {may(30), may(31)}
    assert_rows(
        spark.read.parquet(staging_path),
        [row for row in first_run_rows if row[0] == may(31)],
    )


def test_window_can_end_today_and_empty_run_is_noop(with_views, store):
    inputs = with_views(("A", "fresh", date.today() - timedelta(3)))
    expected = [(may(31), "A", "fresh", 1, "top_products")]
    assert_rows(
        daily.run_daily(inputs, store.path, may(31), window_end=daily.TODAY), expected
    )
    assert_rows(daily.run_daily(inputs, store.path, may(31)), expected)


def test_incremental_run_matches_full_run_without_rereading_processed_files(
    spark, awkward, store, tmp_path
):
    tables = generate_edge_case_tables()
    counts_path = str(tmp_path / "counts")
    input_dir = write_tables(
        tmp_path / "inputs", advertiser_ids=tables["advertiser_ids"]
    )
    write_tables(input_dir, **{name: tables[name][::2] for name in LOG_SCHEMAS})
    run_daily_incrementally(Inputs(spark, input_dir), counts_path, store.path, may(30))

    for name in LOG_SCHEMAS:
        Path(input_dir, f"{name}.parquet/part-0.parquet").write_text(
            "made unreadable for the test"
        )
    write_tables(input_dir, **{name: tables[name][1::2] for name in LOG_SCHEMAS})
    expected = collect_sorted_rows(
        recommend(awkward.events(), awkward["advertiser_ids"], may(31))
    )
    for _ in range(2):
        assert_rows(
            run_daily_incrementally(
                Inputs(spark, input_dir), counts_path, store.path, may(31)
            ),
            expected,
        )


def test_incremental_run_rejects_counts_from_full_rebuild(
    spark, awkward, store, tmp_path
):
    DailyCounts(spark, str(tmp_path / "counts")).rebuild(awkward.events())
    with pytest.raises(ShelfrankError, match="counted twice"):
        run_daily_incrementally(awkward, str(tmp_path / "counts"), store.path, may(31))


def test_strict_csv_run_fails_before_publishing(spark, awkward, store, tmp_path):
    quarantine_path = str(tmp_path / "quarantine")
    with pytest.raises(MalformedInput, match="malformed date in uploads/"):
        daily.run_daily_from_uploads(
            awkward["csv_objects"], store.path, quarantine_path, may(31), strict=True
        )
    assert store.version().number == 0
    reasons = {row.reason for row in spark.read.parquet(quarantine_path).collect()}
    assert reasons == {
        "empty",
        "unknown_dataset",
        "missing_column",
        "field_count",
        "bad_date",
    }


def test_stage_outputs_are_not_reused_across_run_dates(staged_run):
    staged_run(may(30)).run("filter_logs")
    with pytest.raises(NotReady):
        staged_run(may(31)).run("rank_views")


def test_republish_rewrites_only_changed_partitions(spark, with_views, store):
    inputs = with_views(("A", "p2", may(20)))
    run_dates = [may(29), may(30), may(31)]
    daily.backfill(inputs, store.path, may(29), may(31))
    original_folders = store.version().folders_of([may(29), may(30)])
    late_events_df = make_df(
        spark, LATE_EVENTS_SCHEMA, [("A", "p1", "view", may(31), None)]
    )

    diff_df = republish(
        store, inputs.events(), late_events_df, inputs["advertiser_ids"], run_dates
    )
    assert_rows(
        diff_df,
        [
            (may(31), "A", "top_products", 1, "p2", "p1"),
            (may(31), "A", "top_products", 2, None, "p2"),
        ],
    )
    assert_rows(
        store.read([may(31)]).select("product_id", "ranking"), [("p1", 1), ("p2", 2)]
    )
    assert store.version().folders_of([may(29), may(30)]) == original_folders
    assert republish(
        store, inputs.events(), late_events_df, inputs["advertiser_ids"], run_dates
    ).isEmpty()


def test_rerun_overwrites_snapshot(with_views, tmp_path):
    snapshot_path = str(tmp_path / "snapshot")
    assert_rows(
        run_best_snapshot(with_views(("A", "p1", None)), snapshot_path),
        [("A", "p1", "top_product")],
    )
    assert_rows(
        run_best_snapshot(with_views(("A", "p2", may(1))), snapshot_path),
        [("A", "p2", "top_product")],
    )

"""Tests for the physical plan properties that determine job scalability."""

import re

from shelfrank.operators import models
from shelfrank.operators.lists import filter_latest_date
from shelfrank.plans.daily import date_range
from shelfrank.sources.inputs import Inputs
from shelfrank.sources.store import open_store, read_recent
from tests.support import NO_BROADCAST, may, get_executed_plan, settings


def count_log_shuffles(plan):
    """Count hash shuffles, excluding the active advertiser shuffle, which is keyed only on advertiser_id."""
    return len(
        re.findall(r"Exchange hashpartitioning\((?!advertiser_id#\d+, \d+\))", plan)
    )


def test_daily_run_scans_each_log_once_and_shuffles_twice(awkward):
    plan = get_executed_plan(
        models.recommend(awkward.events(), awkward["advertiser_ids"], may(31))
    )
    assert len(re.findall(r"FileScan parquet \[[^\]]*product_id", plan)) == 2
    assert count_log_shuffles(plan) == 2
    assert "Python" not in plan


def test_top_k_limit_is_applied_before_shuffle_or_join_by_advertiser(spark, awkward):
    for conf in ({}, NO_BROADCAST):
        with settings(spark, conf):
            plan = get_executed_plan(
                models.recommend(awkward.events(), awkward["advertiser_ids"], may(31))
            )
        partial_limit = re.search(
            r"Exchange hashpartitioning\(.*model.*\n.*WindowGroupLimit.*Partial", plan
        )
        assert "Join" not in plan[partial_limit.end() :]


def test_backfill_has_no_range_join(awkward):
    plan = get_executed_plan(
        models.recommend_for_dates(
            awkward.events(), awkward["advertiser_ids"], date_range(may(5), may(31))
        )
    )
    assert count_log_shuffles(plan) == 3
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_backfill_pre_aggregates_before_first_shuffle_with_broadcast_disabled(
    spark, awkward
):
    with settings(spark, NO_BROADCAST):
        plan = get_executed_plan(
            models.recommend_for_dates(
                awkward.events(), awkward["advertiser_ids"], date_range(may(5), may(31))
            )
        )
    scan_offsets = [
        scan.start()
        for scan in re.finditer(r"FileScan parquet \[[^\]]*product_id", plan)
    ]
    first_stage = plan[: scan_offsets[0]].rpartition("Exchange")[2]
    assert len(scan_offsets) == 2
    assert "partial_sum" in first_stage and "Join" not in first_stage


def test_date_window_prunes_log_partitions(spark, awkward, tmp_path):
    awkward["product_views"].write.partitionBy("date").parquet(
        str(tmp_path / "product_views.parquet")
    )
    views = Inputs(spark, str(tmp_path))["product_views"]
    plan = get_executed_plan(
        models.top_products(views, awkward["advertiser_ids"], may(31))
    )
    assert re.search(r"PartitionFilters: \[[^\]]*date#\d+ >= 2023-05-01", plan)


def test_all_time_ctr_prunes_date_column(awkward):
    assert "date:" not in get_executed_plan(
        models.product_ctr(awkward["ads_views"], awkward["advertiser_ids"])
    )


def test_lookups_read_only_required_date_partitions(spark, awkward, tmp_path):
    store = open_store(spark, str(tmp_path))
    store.overwrite(awkward["recommendations"])
    assert re.search(
        r"PartitionFilters: \[[^\]]*date#\d+ = Subquery",
        get_executed_plan(filter_latest_date(store.read())),
    )
    assert all("date=2023-05-31" in path for path in read_recent(store).inputFiles())

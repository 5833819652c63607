"""Tests for job shuffle volume, output size and memory usage. All data is synthetic."""

from shelfrank.operators.models import recommend_for_dates
from shelfrank.operators.skew import bucket_hot_keys
from shelfrank.plans.daily import date_range
from shelfrank.plans.exports import export_csv
from shelfrank.plans.incremental import run_daily_incrementally
from shelfrank.plans.retention import compact_small_files
from shelfrank.schemas import PRODUCT_VIEWS_SCHEMA
from shelfrank.sources.inputs import Inputs
from shelfrank.sources.table import Table
from tests.support import (
    NO_COALESCING,
    assert_rows,
    make_df,
    may,
    measured,
    collect_sorted_rows,
    generate_shuffled_views,
    settings,
    write_tables,
)


def make_inputs(spark, base_dir, views):
    advertiser_ids = sorted({view[:1] for view in views})
    return Inputs(
        spark,
        write_tables(
            base_dir / "inputs",
            product_views=views,
            ads_views=[],
            advertiser_ids=advertiser_ids,
        ),
    )


def test_backfill_shuffles_top_k_instead_of_all_candidates_per_date(spark, tmp_path):
    views = generate_shuffled_views(20, 40, 1)
    inputs = make_inputs(spark, tmp_path, views)
    with settings(spark, NO_COALESCING), measured(spark) as metrics:
        recommendations = collect_sorted_rows(
            recommend_for_dates(
                inputs.events(),
                inputs["advertiser_ids"],
                date_range(may(1), may(20)),
                k=5,
            )
        )
    assert len(recommendations) == 20 * 20 * 5
    assert metrics.shuffled_rows < 3 * len(views) + 2 * len(recommendations)


def test_only_hot_keys_are_split_into_buckets(spark):
    views = [
        (name, f"p{n}", may(1))
        for name, size in (("hot", 30), ("usual", 10))
        for n in range(size)
    ]
    df = make_df(spark, PRODUCT_VIEWS_SCHEMA, views)
    buckets_df = df.select(
        "advertiser_id",
        bucket_hot_keys(df, "advertiser_id", "product_id", rows_per_slice=10),
    )
    assert_rows(
        buckets_df.distinct().groupBy("advertiser_id").count(),
        [("hot", 30), ("usual", 1)],
    )


def test_export_shuffles_less_than_half_of_output_size(spark, tmp_path):
    inputs = make_inputs(spark, tmp_path, generate_shuffled_views(3000, 10, 1))
    with measured(spark) as metrics:
        export_csv(inputs, str(tmp_path / "export"))
    assert (
        metrics.shuffled_bytes
        < sum(path.stat().st_size for path in tmp_path.glob("export/*/*.csv")) / 2
    )


def test_incremental_run_aggregates_new_files_within_shuffle_budget(spark, tmp_path):
    views = generate_shuffled_views(3000, 10, 1)
    inputs = make_inputs(spark, tmp_path, views)
    with measured(spark) as metrics:
        run_daily_incrementally(
            inputs, str(tmp_path / "counts"), str(tmp_path / "store"), may(31), days=1
        )
    assert metrics.written_rows >= len(views) and metrics.shuffled_bytes < 40 * len(
        views
    )


def test_small_file_compaction_stays_within_shuffle_budget(spark, tmp_path):
    views = generate_shuffled_views(3000, 10, 1)
    log_table = Table(spark, str(tmp_path), PRODUCT_VIEWS_SCHEMA)
    for batch in (views[100:], views[:100]):
        log_table.append(make_df(spark, PRODUCT_VIEWS_SCHEMA, batch))
    with measured(spark) as metrics:
        compact_small_files(log_table)
    assert len(
        log_table.read().inputFiles()
    ) == 1 and metrics.shuffled_bytes < 18 * len(views)
    assert_rows(log_table.read(), views)

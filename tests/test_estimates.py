"""Tests that compare approximate aggregations with exact results."""

import math
import re
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from shelfrank.operators import sketches
from shelfrank.plans.daily import date_range
from shelfrank.queries import estimates
from shelfrank.queries.shared_sql import AD_EVENTS
from shelfrank.schemas import (
    ADS_VIEWS_SCHEMA,
    ADVERTISER_IDS_SCHEMA,
    PRODUCT_VIEWS_SCHEMA,
)
from tests.support import (
    make_df,
    june,
    may,
    get_executed_plan,
    repeated,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture(params=["awkward", "sample"])
def folder(request, awkward_dir, sample_data):
    return awkward_dir if request.param == "awkward" else str(sample_data / "sf0.01")


def log(data_dir, table_name):
    return [
        row for row in run_sql(f"FROM {table_name}", data_dir)[1] if None not in row[:2]
    ]


def is_in_may(day):
    return day is not None and may(1) <= day <= may(31)


def near(count):
    return pytest.approx(count, rel=0.05, abs=2 if count else 0)


def test_catalog_size_estimates_are_within_tolerance(spark, folder):
    viewed, advertised = (
        {row[:2] for row in log(folder, name)}
        for name in ("product_views", "ads_views")
    )
    sizes = [
        Counter(advertiser for advertiser, _ in pairs)
        for pairs in (viewed, advertised, viewed | advertised)
    ]
    expected = [
        (advertiser, *(near(size[advertiser]) for size in sizes))
        for advertiser in sorted(sizes[2])
    ]
    assert collect_sorted_rows(estimates.approx_catalog_size(spark, folder)) == expected


def test_catalog_size_estimates_at_high_cardinality(spark):
    products = spark.range(300_000).select(
        "id", F.lit("A").alias("advertiser_id"), F.hex("id").alias("product_id")
    )
    sizes = sketches.estimate_catalog_sizes(
        products.where("id < 200000"), products.where("id >= 150000")
    )
    assert collect_sorted_rows(sizes) == [
        ("A", near(200_000), near(150_000), near(300_000))
    ]


def test_rolling_reach_estimates_are_within_tolerance(spark, folder):
    impressions = [
        row for row in log(folder, "ads_views") if row[2] == "impression" and row[3]
    ]
    expected = []
    for end in date_range(may(5), june(7)):
        start = end - timedelta(30)
        window = [row[:2] for row in impressions if start <= row[3] <= end]
        expected.append(
            (
                end,
                len(window),
                near(len({row[0] for row in window})),
                near(len(set(window))),
            )
        )
    assert (
        collect_sorted_rows(estimates.approx_rolling_reach(spark, folder)) == expected
    )


def assert_frequent_products(result, views, k, tolerance):
    exact_counts = defaultdict(Counter)
    rows_by_advertiser = defaultdict(list)
    for advertiser, product, _ in views:
        exact_counts[advertiser][product] += 1
    for row in result.orderBy("ranking").collect():
        rows_by_advertiser[row.advertiser_id].append(row)
    assert rows_by_advertiser.keys() == exact_counts.keys()
    for advertiser, rows in rows_by_advertiser.items():
        counts, top_products = exact_counts[advertiser], {
            row.product_id for row in rows
        }
        max_error = tolerance * counts.total()
        assert [row.ranking for row in rows] == list(range(1, min(k, len(counts)) + 1))
        assert rows == sorted(
            rows, key=lambda row: (-row.estimated_views, row.product_id)
        )
        assert len(top_products) == len(rows) and top_products <= counts.keys()
        assert all(row.total_views == counts.total() for row in rows)
        assert all(
            abs(row.estimated_views - counts[row.product_id]) <= max_error
            for row in rows
        )
        max_omitted_count = max(
            (counts[product] for product in counts.keys() - top_products), default=0
        )
        assert (
            max_omitted_count - min(counts[product] for product in top_products)
            <= 2 * max_error
        )


def test_frequent_product_estimates_are_within_tolerance(spark, folder):
    active_ids = {row[0] for row in run_sql("FROM advertiser_ids", folder)[1]}
    views = [
        row
        for row in log(folder, "product_views")
        if row[0] in active_ids and is_in_may(row[2])
    ]
    assert_frequent_products(
        estimates.approx_top_products(spark, folder), views, 20, 0.005
    )


def test_frequent_products_when_catalog_exceeds_sketch_capacity(spark):
    sizes = {"flat": 30_000, "just over": 3_100, "just within": 3_000}
    views = [
        (name, f"p{i}", may(9)) for name, size in sizes.items() for i in range(size)
    ]
    views += repeated(
        *[("steep", f"p{i}", may(9), 1 + 3000 // (i + 1)) for i in range(20_000)]
    )
    advertisers = make_df(
        spark, ADVERTISER_IDS_SCHEMA, [(name,) for name in [*sizes, "steep"]]
    )
    result = sketches.estimate_frequent_products(
        make_df(spark, PRODUCT_VIEWS_SCHEMA, views), advertisers, may(31)
    )
    assert_frequent_products(result, views, 20, 0.005)


def test_uniform_views_return_full_top_k_without_shuffling_by_product(spark):
    columns = [
        F.lit("A").alias("advertiser_id"),
        F.hex("id").alias("product_id"),
        F.lit(may(1)).alias("date"),
    ]
    advertisers = make_df(spark, ADVERTISER_IDS_SCHEMA, [("A",)])
    result = sketches.estimate_frequent_products(
        spark.range(50_000).select(columns), advertisers, may(31)
    )
    assert not re.search(
        r"Exchange hashpartitioning\([^)]*product_id", get_executed_plan(result)
    )
    rows = result.collect()
    assert (
        sorted(row.ranking for row in rows) == list(range(1, 21))
        and len({row.product_id for row in rows}) == 20
    )
    assert all(
        abs(row.estimated_views - 1) <= 250 and row.total_views == 50_000
        for row in rows
    )


def test_product_quantiles_are_within_rank_error_bound(spark, folder):
    view_counts = Counter(
        row[:2] for row in log(folder, "product_views") if is_in_may(row[2])
    )
    ad_counts = Counter(
        (row[2], row[:2]) for row in log(folder, "ads_views") if is_in_may(row[3])
    )
    impressions = {
        product: count
        for (event_type, product), count in ad_counts.items()
        if event_type == "impression"
    }
    metrics = {
        "product_views": view_counts.values(),
        "impressions": impressions.values(),
        "ctr": [
            ad_counts["click", product] / count
            for product, count in impressions.items()
        ],
    }
    rows = collect_sorted_rows(estimates.approx_product_quantiles(spark, folder))
    assert [row[:2] for row in rows] == [
        (name, pct) for name in sorted(metrics) for pct in (25, 50, 75, 90, 99)
    ]
    for metric, percentile, product_count, estimate in rows:
        values = metrics[metric]
        assert product_count == len(values) and estimate in values
        assert (
            100 * sum(value < estimate for value in values)
            <= (percentile + 0.5) * product_count
        )
        assert (
            100 * sum(value <= estimate for value in values)
            >= (percentile - 0.5) * product_count
        )


def test_sampled_ctr(spark, folder, tmp_path):
    exact_counts = Counter(
        run_sql(f"SELECT advertiser_id, type FROM {AD_EVENTS}", folder)[1]
    )
    rows = estimates.sampled_advertiser_ctr(
        spark, folder, output=str(tmp_path / "sample")
    ).collect()
    assert {row.advertiser_id for row in rows} == {
        advertiser for advertiser, _ in exact_counts
    } - {None}
    for advertiser, clicks, sampled_impressions, estimate in rows:
        impressions = exact_counts[advertiser, "impression"]
        assert clicks == exact_counts[advertiser, "click"]
        assert (
            abs(sampled_impressions - impressions / 10)
            <= 6 * math.sqrt(0.09 * impressions) + 3
        )
        assert estimate == (
            clicks / (10 * sampled_impressions) if sampled_impressions else None
        )
    weights = (
        spark.read.parquet(str(tmp_path / "sample")).select("type", "weight").distinct()
    )
    assert collect_sorted_rows(weights) == [("click", 1), ("impression", 10)]


def test_duplicate_rows_are_sampled_independently_and_reproducibly(spark):
    ads = make_df(
        spark, ADS_VIEWS_SCHEMA, repeated(("A", "p1", "impression", may(1), 10_000))
    )
    sizes = [sketches.sample_impressions(ads, seed).count() for seed in (1, 1, 2, 3, 4)]
    assert all(850 < size < 1150 for size in sizes)
    assert sizes[0] == sizes[1]
    assert len(set(sizes)) > 1

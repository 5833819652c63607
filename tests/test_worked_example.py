"""Tests that reports match hand-calculated results on a small example dataset."""

import math
from datetime import datetime

import pytest

from shelfrank.queries import audits, evaluation, lookups, rankings, traffic
from tests.support import assert_rows, may, repeated, write_tables

VIEWS, CTR = "top_products", "top_ctr"
TABLES = {
    "advertiser_ids": [("A",), ("A",), ("S",)],
    "product_views": repeated(
        ("A", "p1", may(31), 2),
        ("A", "p1", may(20), 3),
        ("A", "p2", may(25), 5),
        ("A", "p3", may(1), 2),
        ("A", None, may(31), 1),
        ("a ", "p1", may(31), 1),
    ),
    "ads_views": repeated(
        ("A", "p1", "impression", may(30), 10),
        ("A", "p1", "click", may(30), 1),
        ("A", "p1", "impression", may(31), 4),
        ("A", "p1", "click", may(31), 4),
        ("A", "p4", "impression", may(31), 2),
        ("A", "p4", "hover", None, 1),
    ),
    "recommendations": [
        (may(30), "A", "p1", 1, CTR),
        (may(30), "A", "p2", 1, VIEWS),
        (may(31), "A", "p2", 1, VIEWS),
        (may(31), "A", "p3", 2, VIEWS),
        (may(31), "A", "p9", 3, VIEWS),
        (may(31), "Z", "p1", 1, CTR),
        (may(31), "Z", "p5", 1, VIEWS),
        (may(31), "Z", "p1", 2, VIEWS),
    ],
    "late_events": [
        ("A", "p1", "view", may(1), datetime(2023, *day, 23))
        for day in [(5, 3), (5, 11), (6, 10)]
    ],
}
INACTIVE_WEEKS = [
    (may(1), 2, 0, 0, 1, None),
    (may(15), 3, 0, 0, 1, None),
    (may(22), 5, 0, 0, 1, None),
]
EXPECTED = {
    rankings.multi_window_top_products: [
        (0, "A", "p1", 2, 1),
        (7, "A", "p2", 5, 1),
        (7, "A", "p1", 2, 2),
        (30, "A", "p1", 5, 1),
        (30, "A", "p2", 5, 2),
        (30, "A", "p3", 2, 3),
    ],
    rankings.trending_products: [("A", "p2", 0, 5, 5, 1)],
    rankings.blended_ranking: [
        ("A", "p2", 20, 1, 1),
        ("A", "p3", 19, 1, 2),
        ("A", "p9", 18, 1, 3),
        ("Z", "p1", 39, 2, 1),
        ("Z", "p5", 20, 1, 2),
    ],
    rankings.tied_best_products: [
        ("A", "top_product", "p1", 5.0, 2),
        ("A", "top_product", "p2", 5.0, 2),
        ("A", "top_CTR", "p1", 5 / 14, 1),
    ],
    audits.log_quality_profile: [
        ("product_views", "A", 13, 1, 0, 0, 0, 12, 0),
        ("product_views", "a ", 1, 0, 0, 0, 0, 1, 0),
        ("ads_views", "A", 22, 0, 1, 0, 1, 22, 0),
    ],
    audits.active_list_audit: [
        ("A", 2, 13, 22, 70, "active"),
        ("S", 1, 0, 0, 0, "silent"),
        ("a ", 0, 1, 0, 0, "misspelt"),
    ],
    audits.stale_advertisers: [
        ("A", CTR, may(30), 1),
        ("S", CTR, None, None),
        ("S", VIEWS, None, None),
    ],
    audits.reconcile_store_with_logs: [
        ("A", VIEWS, 3, 3, 2, 0),
        ("A", CTR, 0, 2, 0, 0),
        ("Z", VIEWS, 2, 0, 0, 0),
        ("Z", CTR, 1, 0, 0, 0),
    ],
    audits.catalog_coverage: [
        ("A", 4, 3, 1, 0.75),
        ("a ", 1, 0, 0, 0.0),
        ("Z", 0, 0, 2, None),
    ],
    audits.retired_recommendations: [
        (may(31), "A", "p2", 1, VIEWS, may(25)),
        (may(31), "A", "p3", 2, VIEWS, may(1)),
        *[(*row, None) for row in TABLES["recommendations"][4:]],
    ],
    lookups.fallback_recommendations: [
        (may(30), "A", "p1", 1, CTR, 1),
        *[(*row, 0) for row in TABLES["recommendations"][2:5]],
    ],
    traffic.late_arrival_profile: [("A", 3, 10, 40, 40, 1)],
    traffic.product_funnel: [
        ("A", "p1", 5, 14, 5, 5 / 14, 5 / 12, 14 / 16),
        ("A", "p2", 5, 0, 0, None, 5 / 12, 0.0),
        ("A", "p3", 2, 0, 0, None, 2 / 12, 0.0),
        ("A", "p4", 0, 2, 0, 0.0, 0.0, 2 / 16),
    ],
    traffic.rolling_product_ctr: [
        ("A", "p1", may(30), 10, 1, 10, 1, 0.1),
        ("A", "p1", may(31), 4, 4, 14, 5, 5 / 14),
        ("A", "p4", may(31), 2, 0, 2, 0, 0.0),
    ],
    traffic.traffic_rollup: [
        *[("advertiser_week", "A", *week) for week in INACTIVE_WEEKS],
        ("advertiser_week", "A", may(29), 2, 16, 5, 2, 5 / 16),
        ("advertiser_week", "a ", may(29), 1, 0, 0, 1, None),
        ("advertiser", "A", None, 12, 16, 5, 4, 5 / 16),
        ("advertiser", "a ", None, 1, 0, 0, 1, None),
        *[("week", None, *week) for week in INACTIVE_WEEKS],
        ("week", None, may(29), 3, 16, 5, 3, 5 / 16),
        ("total", None, None, 13, 16, 5, 5, 5 / 16),
    ],
    traffic.view_concentration: [
        ("A", "p1", 5, 1, 5, 5 / 12),
        ("A", "p2", 5, 2, 10, 10 / 12),
        ("A", "p3", 2, 3, 12, 1.0),
    ],
    traffic.ctr_anomalies: [
        ("A", may(31), 6, 4, 0.1, (4 - 0.6) / math.sqrt(0.6 * 0.9))
    ],
    evaluation.next_day_hit_rate: [
        (may(30), CTR, 1, 2, 2, 4, 4, 1.0, 1.0),
        (may(30), VIEWS, 1, 2, 0, 4, 0, 0.0, 0.0),
        (may(31), CTR, 1, 0, 0, 0, 0, None, None),
        (may(31), VIEWS, 2, 0, 0, 0, 0, None, None),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("example"), **TABLES)


@pytest.mark.parametrize("query", EXPECTED)
def test_report_matches_expected_rows(spark, folder, query):
    assert_rows(query(spark, folder), EXPECTED[query])

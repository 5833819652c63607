"""Tests for the top_products and top_ctr models on small tables with hand-computed results."""

from datetime import date

import pytest

from shelfrank.operators import models, variants
from shelfrank.operators.events import daily_counts, filter_active, union_log_events
from shelfrank.schemas import (
    ADS_VIEWS_SCHEMA,
    ADVERTISER_IDS_SCHEMA,
    PRODUCT_VIEWS_SCHEMA,
)
from tests.support import assert_rows, make_df, june, may, repeated, collect_sorted_rows

APRIL_30 = date(2023, 4, 30)


@pytest.fixture(scope="module")
def advertisers(spark):
    return make_df(
        spark, ADVERTISER_IDS_SCHEMA, [("A",), ("B",), ("B",), ("D",), (None,)]
    )


@pytest.fixture(scope="module")
def views(spark):
    rows = repeated(
        ("A", "p2", may(31), 2),
        ("A", "p1", may(1), 2),
        ("A", "p3", may(15), 1),
        ("A", "p3", APRIL_30, 3),
        ("A", "p4", june(1), 4),
        ("A", None, may(15), 5),
        ("B", "001234", may(10), 1),
        ("B", "p9", None, 2),
        ("C", "p1", may(10), 9),
        (None, "p1", may(10), 9),
    )
    return make_df(spark, PRODUCT_VIEWS_SCHEMA, rows)


@pytest.fixture(scope="module")
def ads(spark):
    rows = repeated(
        ("A", "p1", "impression", may(10), 4),
        ("A", "p1", "click", may(10), 1),
        ("A", "p1", "Click", may(10), 7),
        ("A", "p2", "impression", may(10), 3),
        ("A", "p3", "impression", may(10), 1),
        ("A", "p3", "click", may(10), 2),
        ("A", "p4", "click", may(10), 5),
        ("B", "p8", "impression", may(10), 2),
        ("B", "p7", "impression", may(10), 1),
        ("B", "p8", "click", APRIL_30, 1),
        ("C", "p1", "impression", may(10), 1),
    )
    return make_df(spark, ADS_VIEWS_SCHEMA, rows)


def test_filter_active_does_not_duplicate_or_drop_active_rows(views, advertisers):
    assert_rows(
        filter_active(views, advertisers),
        [row for row in collect_sorted_rows(views) if row[0] in ("A", "B")],
    )


def test_window_is_inclusive_and_ties_are_broken_by_product_id(views, advertisers):
    ranking = models.top_products(views, advertisers, may(31), k=2)
    assert_rows(
        ranking,
        [
            ("A", "p1", 2, 1, may(31)),
            ("A", "p2", 2, 2, may(31)),
            ("B", "001234", 1, 1, may(31)),
        ],
    )


def test_window_length_is_configurable(views, advertisers):
    assert_rows(
        models.top_products(views, advertisers, may(31), days=0),
        [("A", "p2", 2, 1, may(31))],
    )


def test_ctr_may_be_zero_or_above_one_but_requires_an_impression(ads, advertisers):
    assert_rows(
        models.top_ctr(ads, advertisers, may(31), k=2).drop("date"),
        [
            ("A", "p3", 1, 2, 2.0, 1),
            ("A", "p1", 4, 1, 0.25, 2),
            ("B", "p7", 1, 0, 0.0, 1),
            ("B", "p8", 2, 0, 0.0, 2),
        ],
    )


def test_all_time_best_products_ignore_window_and_null_date_views(
    views, ads, advertisers
):
    assert_rows(
        models.get_most_viewed_product(views, advertisers),
        [("A", "p3", 4), ("B", "001234", 1)],
    )
    assert_rows(
        models.best_ctr(ads, advertisers),
        [("A", "p3", 1, 2, 2.0), ("B", "p8", 2, 1, 0.5)],
    )


def test_ties_are_broken_by_code_point(spark, advertisers):
    products = ["\U0001f600", "\uff5e", "a", "Z", "Z ", ""]
    tied_views = make_df(
        spark, PRODUCT_VIEWS_SCHEMA, [("A", product, may(31)) for product in products]
    )
    ranking = models.top_products(tied_views, advertisers, may(31)).select(
        "ranking", "product_id"
    )
    assert_rows(ranking, enumerate(sorted(products), 1))


def test_window_end_can_differ_from_run_date(views, ads, advertisers):
    recommendations = models.recommend(
        union_log_events(views, ads), advertisers, may(5), days=0, window_end=june(1)
    )
    assert_rows(recommendations, [(may(5), "A", "p4", 1, "top_products")])


def test_backfill_matches_individual_daily_runs(awkward):
    run_dates = [date(2023, 4, 4), may(1), may(2), may(21), june(9)]
    events = awkward.events()
    advertisers = awkward["advertiser_ids"]
    expected = [
        row
        for day in run_dates
        for row in collect_sorted_rows(models.recommend(events, advertisers, day, 7, 3))
    ]
    assert {row[0] for row in expected} == set(run_dates)
    assert_rows(
        models.recommend_for_dates(events, advertisers, run_dates, 7, 3), expected
    )


def test_rankings_from_repartitioned_daily_counts_match_raw_events(awkward):
    events = awkward.events()
    advertisers = awkward["advertiser_ids"]
    from_counts = models.recommend(
        daily_counts(events).repartition(5), advertisers, may(31)
    )
    assert_rows(
        from_counts, collect_sorted_rows(models.recommend(events, advertisers, may(31)))
    )


def test_ctr_lower_bound_penalizes_small_samples(spark, advertisers):
    rows = repeated(
        ("A", "lucky", "impression", may(9), 1),
        ("A", "lucky", "click", may(9), 3),
        ("A", "proven", "impression", may(9), 200),
        ("A", "proven", "click", may(9), 80),
        ("A", "unclicked", "impression", may(9), 11),
    )
    ranking = variants.rank_by_ctr_lower_bound(
        make_df(spark, ADS_VIEWS_SCHEMA, rows), advertisers, may(31)
    )
    expected = [(1, "proven", 0.3346), (2, "lucky", 0.2065), (3, "unclicked", 0.0)]
    assert_rows(ranking.select("ranking", "product_id", "score"), expected, rel=1e-3)

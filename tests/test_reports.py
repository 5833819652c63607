"""Edge case tests for audits and reports, with hand-computed expected results."""

import math
from datetime import datetime, timedelta

from shelfrank.operators import audits, evaluation, list_history, lookups, merges
from shelfrank.schemas import (
    ADS_VIEWS_SCHEMA,
    ADVERTISER_IDS_SCHEMA,
    API_REQUESTS_SCHEMA,
    PRODUCT_VIEWS_SCHEMA,
    RECOMMENDATIONS_SCHEMA,
)
from tests.support import assert_rows, make_df, may, repeated


def make_ctr_recommendations(day, advertiser, **rankings):
    return [
        (day, advertiser, product, ranking, "top_ctr")
        for product, ranking in rankings.items()
    ]


def make_recommendations_df(spark, *lists):
    return make_df(
        spark, RECOMMENDATIONS_SCHEMA, [row for rows in lists for row in rows]
    )


def test_audit_requires_consecutive_ranks_starting_at_one(spark):
    rankings = {
        "sound": [2, 1, 3],
        "repeat hiding a gap": [1, 1, 3],
        "starts at zero": [0, 1, 3],
        "gap": [1, 2, 4],
        "long": range(1, 131),
        "long with a repeat": [*range(1, 129), 64, 130],
    }
    lists = [
        make_ctr_recommendations(
            may(1), name, **{f"p{i}": r for i, r in enumerate(ranks)}
        )
        for name, ranks in rankings.items()
    ]
    violations = audits.audit_store_integrity(
        make_recommendations_df(spark, *lists)
    ).select("advertiser_id", "problem")
    assert_rows(
        violations,
        [
            (name, "too_long" if name == "long" else "bad_ranks")
            for name in list(rankings)[1:]
        ],
    )


def test_dry_run_marks_extended_or_truncated_lists_as_changed(spark):
    short_list, long_list = {"a": 1}, {"a": 1, "b": 2}
    stored = {
        "same": long_list,
        "grows": short_list,
        "shrinks": long_list,
        "lost": short_list,
    }
    staged = {
        "same": long_list,
        "grows": long_list,
        "shrinks": short_list,
        "new": short_list,
    }
    dfs = [
        make_recommendations_df(
            spark,
            *[make_ctr_recommendations(may(1), name, **lists[name]) for name in lists],
        )
        for lists in (stored, staged)
    ]
    assert_rows(
        merges.preview_replacement(*dfs).drop("date", "model"),
        [
            ("same", 2, 2, 2, "same"),
            ("grows", 1, 2, 1, "changed"),
            ("shrinks", 2, 1, 1, "changed"),
            ("lost", 1, 0, 0, "lost"),
            ("new", 0, 1, 0, "new"),
        ],
    )


def test_streak_continues_across_missing_dates_but_ends_on_missing_list(spark):
    store = make_recommendations_df(
        spark,
        *[make_ctr_recommendations(may(day), "A", a=day) for day in (1, 4, 6)],
        make_ctr_recommendations(may(5), "B", a=1),
    )
    assert_rows(
        list_history.ranking_streaks(store).drop("model", "product_id"),
        [
            ("A", may(1), may(4), 2, 1, False),
            ("A", may(6), may(6), 1, 6, True),
            ("B", may(5), may(5), 1, 1, False),
        ],
    )


def test_ranking_changes_compare_with_previous_list_regardless_of_age(spark):
    store = make_recommendations_df(
        spark,
        make_ctr_recommendations(may(1), "A", a=1, b=2, c=3, d=4),
        make_ctr_recommendations(may(20), "A", b=1, a=2, c=3, e=4),
    )
    assert_rows(
        list_history.ranking_changes(store).select(
            "product_id", "previous_ranking", "ranking", "movement"
        ),
        [
            ("a", 1, 2, "down"),
            ("b", 2, 1, "up"),
            ("d", 4, None, "left"),
            ("e", None, 4, "entered"),
        ],
    )


def test_replay_serves_each_date_from_3am_next_day(spark):
    store = make_recommendations_df(
        spark,
        make_ctr_recommendations(may(1), "A", a=1, b=2),
        make_ctr_recommendations(may(2), "B", a=1),
    )
    available_at = datetime(2023, 5, 2, 3)
    epsilon = timedelta(microseconds=1)
    timestamps = [available_at - epsilon, available_at, available_at + timedelta(1)]
    requests = make_df(
        spark,
        API_REQUESTS_SCHEMA,
        [(i, ts, "recommendations", "A", "top_ctr") for i, ts in enumerate(timestamps)],
    )
    assert_rows(
        lookups.replay(requests, store),
        [
            (0, None, 0, 404, None),
            (1, may(1), 2, 200, may(1)),
            (2, may(2), 0, 404, may(1)),
        ],
    )


def test_ad_event_uses_rank_from_latest_list_before_event_date(spark):
    store = make_recommendations_df(
        spark,
        make_ctr_recommendations(may(1), "A", a=1),
        make_ctr_recommendations(may(1), "A", a=7),
        make_ctr_recommendations(may(3), "A", b=2),
    )
    events = [("a", 1), ("a", 3), ("a", 4), ("b", 2), ("b", 30)]
    ads = make_df(
        spark,
        ADS_VIEWS_SCHEMA,
        [("A", product, "impression", may(day)) for product, day in events],
    )
    by_rank = evaluation.ctr_by_published_rank(store, ads).select(
        "ranking", "impressions"
    )
    assert_rows(by_rank, [(1, 1), (2, 1), (None, 2)])


def test_ndcg_is_normalized_by_ideal_ranking(spark):
    lists = make_recommendations_df(
        spark,
        make_ctr_recommendations(may(1), "A", a=1, b=2),
        make_ctr_recommendations(may(1), "B", a=1),
    )
    gains = make_df(
        spark,
        "advertiser_id string, product_id string, clicks long",
        [("A", "b", 2), ("A", "unlisted", 3)],
    )
    discounted_gain = 2 / math.log2(3)
    expected = [("A", 2, 5, discounted_gain / (3 + discounted_gain)), ("B", 0, 0, None)]
    assert_rows(evaluation.score_lists(lists, gains).drop("model"), expected)


def test_window_tuning_breaks_ties_by_shortest_window(spark):
    rows = repeated(
        ("A", "steady", may(8), 3),
        ("A", "fad", may(10), 1),
        ("A", "steady", may(11), 2),
    )
    views = make_df(spark, PRODUCT_VIEWS_SCHEMA, rows)
    advertisers = make_df(spark, ADVERTISER_IDS_SCHEMA, [("A",)])
    assert_rows(
        evaluation.tune_window_length(
            views, advertisers, may(10), may(10), windows=(0, 7, 14), lengths=(1,)
        ),
        [(0, 1, 2, 0, 0.0, False), (7, 1, 2, 2, 1.0, True), (14, 1, 2, 2, 1.0, False)],
    )

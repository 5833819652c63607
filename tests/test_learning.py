"""Tests that validate fitted models against brute-force implementations and holdout weeks."""

import math
from collections import Counter, defaultdict
from datetime import date
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfrank.learning import predictions
from shelfrank.learning.consensus import consensus_ranking, reciprocal_terms
from shelfrank.learning.day_effects import day_adjusted_ctr
from shelfrank.learning.prior import HIGHEST, LOWEST, fit_prior
from shelfrank.learning.regression import fit_correction
from shelfrank.operators.events import union_log_events
from shelfrank.queries import learned, rankings_sql, shared_sql, traffic_sql
from shelfrank.schemas import ADS_VIEWS_SCHEMA, PRODUCT_VIEWS_SCHEMA
from shelfrank.sources.inputs import Inputs
from tests.support import (
    assert_rows,
    make_df,
    june,
    may,
    repeated,
    collect_sorted_rows,
    run_sql,
)

NEXT_WEEK_PREDICATE = "date BETWEEN DATE '2023-06-01' AND DATE '2023-06-07'"


@pytest.fixture(scope="module")
def sample(sample_data):
    return str(sample_data / "sf0.01")


def log_likelihood(counts, alpha, beta):
    def log_beta(a, b):
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)

    return sum(
        log_beta(min(k, n) + alpha, n - min(k, n) + beta) - log_beta(alpha, beta)
        for n, k in counts
    )


def assert_ranked_by(rows, score_col):
    rows_by_advertiser = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.ranking):
        rows_by_advertiser[row.advertiser_id].append(row)
    for ranked in rows_by_advertiser.values():
        assert [row.ranking for row in ranked] == list(range(1, len(ranked) + 1))
        assert ranked == sorted(
            ranked, key=lambda row: (-row[score_col], row.product_id)
        )


def test_fit_prior_recovers_true_beta_parameters(spark):
    rng = np.random.default_rng(0)
    impressions = rng.integers(1, 400, 5000)
    counts = list(
        zip(
            impressions.tolist(),
            rng.binomial(impressions, rng.beta(2, 40, len(impressions))).tolist(),
        )
    )
    assert fit_prior(
        make_df(spark, "impressions long, clicks long", counts)
    ) == pytest.approx((2, 40), rel=0.1)


def test_fitted_prior_maximizes_likelihood(spark, awkward_dir):
    rows = learned.fit_ctr_prior(spark, awkward_dir).collect()
    ((alpha, beta),) = {(row.prior_alpha, row.prior_beta) for row in rows}
    counts = [(row.impressions, row.clicks) for row in rows]
    scales = (0.998, 1, 1.002)
    grid = np.geomspace(LOWEST, HIGHEST, 20)
    candidates = [(alpha * a, beta * b) for a in scales for b in scales] + [
        (a, b) for a in grid for b in grid
    ]
    candidates = [
        prior for prior in candidates if LOWEST <= min(prior) and max(prior) <= HIGHEST
    ]
    assert (
        log_likelihood(counts, alpha, beta)
        >= max(log_likelihood(counts, *prior) for prior in candidates) - 1e-9
    )
    posterior_means = [
        (min(clicks, impressions) + alpha) / (impressions + alpha + beta)
        for impressions, clicks in counts
    ]
    assert [row.smoothed_ctr for row in rows] == pytest.approx(posterior_means)


@pytest.mark.parametrize(
    ("counts", "expected"),
    [
        ([(5, 0), (9, 0)], (LOWEST, HIGHEST)),
        ([(5, 7), (9, 9)], (HIGHEST, LOWEST)),
        ([(100, 20)] * 50, (HIGHEST / 4, HIGHEST)),
    ],
    ids=["no clicks", "only clicks", "one rate"],
)
def test_fit_prior_respects_parameter_bounds(spark, counts, expected):
    assert fit_prior(
        make_df(spark, "impressions long, clicks long", counts)
    ) == pytest.approx(expected, rel=0.01)


@pytest.mark.parametrize(
    "rows_per_task", [10_000, 100], ids=["in tasks", "across the cluster"]
)
def test_day_adjusted_ctr_matches_brute_force(awkward, awkward_dir, rows_per_task):
    daily_sql = shared_sql.click_rates_sql(
        shared_sql.ACTIVE_IN_MAY, keys="advertiser_id, product_id, date"
    )
    rows = [
        ((a, p), (a, day), *counts)
        for a, p, day, *counts, _ in run_sql(f"FROM {daily_sql}", awkward_dir)[1]
    ]
    group_sizes = Counter(product[0] for product, *_ in rows).values()
    assert min(group_sizes) < 100 < max(group_sizes)
    day_factors = defaultdict(lambda: 1.0)
    for _ in range(10):
        impressions, clicks, exposure, day_clicks, day_expected = (
            Counter() for _ in range(5)
        )
        for product, day, impression_count, click_count in rows:
            impressions[product] += impression_count
            clicks[product] += click_count
            exposure[product] += impression_count * day_factors[day]
        for product, day, impression_count, click_count in rows:
            day_clicks[day] += click_count
            day_expected[day] += impression_count * clicks[product] / exposure[product]
        day_factors = {
            day: (1 + day_clicks[day]) / (1 + day_expected[day]) for day in day_clicks
        }
    expected = [
        (*key, impressions[key], clicks[key], clicks[key] / exposure[key])
        for key in impressions
    ]
    result = day_adjusted_ctr(
        awkward["ads_views"],
        awkward["advertiser_ids"],
        may(31),
        rows_per_task=rows_per_task,
    )
    assert_rows(result, expected)


def brute_force_pairwise_strengths(entries, iterations):
    ranked_lists = defaultdict(list)
    wins = Counter()
    comparisons = Counter()
    for day, advertiser, model, product, ranking in entries:
        ranked_lists[day, advertiser, model].append(((advertiser, product), ranking))
    for items in ranked_lists.values():
        for (left, left_rank), (right, right_rank) in permutations(items, 2):
            wins[left] += (left_rank < right_rank) + (left_rank == right_rank) / 2
            comparisons[left, right] += 1
    strength = {item: 1.0 for items in ranked_lists.values() for item, _ in items}
    for _ in range(iterations):
        denominator = {item: 2 / (value + 1) for item, value in strength.items()}
        for (left, right), count in comparisons.items():
            denominator[left] += count / (strength[left] + strength[right])
        strength = {item: (wins[item] + 1) / denominator[item] for item in strength}
    return [(*item, value) for item, value in strength.items()]


@pytest.mark.parametrize(
    "rows_per_task", [2_000, 60], ids=["in tasks", "across the cluster"]
)
def test_consensus_matches_brute_force_bradley_terry(
    awkward, awkward_dir, rows_per_task
):
    entries = run_sql(
        f"FROM {shared_sql.ENTRIES} WHERE date >= {shared_sql.LATEST_STORE_DATE} - 7",
        awkward_dir,
    )[1]
    group_sizes = Counter(entry[1] for entry in entries).values()
    assert min(group_sizes) < 60 < max(group_sizes)
    result = consensus_ranking(awkward["recommendations"], rows_per_task=rows_per_task)
    assert_rows(
        result.drop("ranking"), brute_force_pairwise_strengths(entries, 10), rel=1e-10
    )
    assert_ranked_by(result.collect(), "strength")


@pytest.mark.parametrize(("low", "high"), [(2, 2), (1e-3, 50), (1e-9, 1e9)])
def test_exponential_sum_approximates_reciprocal(low, high):
    rates, weights = reciprocal_terms(low, high)
    x = np.geomspace(low, high, 2000)
    assert np.abs(np.exp(-np.outer(x, rates)) @ weights * x - 1).max() < 1e-12


def test_predicted_ctr_beats_global_ctr_on_holdout_week(spark, sample):
    result = learned.click_rate_model(spark, sample)
    holdout_sql = (
        f"SELECT * EXCLUDE (ctr) FROM {shared_sql.click_rates_sql(NEXT_WEEK_PREDICATE)}"
    )
    assert_rows(result.drop("predicted_ctr"), run_sql(holdout_sql, sample)[1])
    history_sql = f"SELECT {shared_sql.AD_COUNTS} FROM {shared_sql.EVENTS} WHERE date <= DATE '2023-05-31'"
    ((total_impressions, total_clicks),) = run_sql(history_sql, sample)[1]
    impressions, clicks, predicted = np.array(
        [row[2:] for row in collect_sorted_rows(result)]
    ).T
    capped_clicks = np.minimum(impressions, clicks)

    def log_loss(rate):
        return -(
            capped_clicks * np.log(rate)
            + (impressions - capped_clicks) * np.log1p(-rate)
        ).sum()

    assert 0 < predicted.min() and predicted.max() < 1
    assert log_loss(predicted) < 0.99 * log_loss(total_clicks / total_impressions)


def test_forecast_beats_trailing_average_on_holdout_week(spark, sample):
    result = learned.forecast_product_views(spark, sample)
    expected_sql = f"""
        SELECT advertiser_id, product_id, past.product_views * 7 / 31, coalesce(week.product_views, 0)
        FROM {shared_sql.view_counts(shared_sql.MAY)} past
            LEFT JOIN {shared_sql.view_counts(NEXT_WEEK_PREDICATE)} week USING (advertiser_id, product_id)
    """
    assert_rows(result.drop("forecast_views"), run_sql(expected_sql, sample)[1])
    baseline, actual, forecast = np.array(
        [row[2:] for row in collect_sorted_rows(result)]
    ).T
    assert forecast.min() >= 0
    assert forecast.sum() == pytest.approx(actual.sum(), rel=0.2)
    assert ((forecast - actual) ** 2).sum() < ((baseline - actual) ** 2).sum()


def test_learned_recommendations_capture_more_clicks_than_top_ctr(spark, sample):
    rows = learned.learned_recommendations(spark, sample).collect()
    clicks_sql = f"SELECT advertiser_id, product_id FROM ads_views WHERE type = 'click' AND {NEXT_WEEK_PREDICATE}"
    clicks = Counter(run_sql(clicks_sql, sample)[1])
    candidates = {
        row[:2]
        for row in run_sql(
            f"FROM {shared_sql.click_rates_sql(shared_sql.ACTIVE_IN_MAY)}", sample
        )[1]
    }
    baseline = {row[:2] for row in run_sql(rankings_sql.TOP_CTR, sample)[1]}
    recommended = {(row.advertiser_id, row.product_id) for row in rows}
    assert_ranked_by(rows, "score")
    assert recommended <= candidates
    assert Counter(advertiser for advertiser, _ in recommended) == Counter(
        advertiser for advertiser, _ in baseline
    )
    assert sum(clicks[product] for product in recommended) > sum(
        clicks[product] for product in baseline
    )


@pytest.mark.parametrize(
    ("burst_day", "new_product"),
    [(may(20), None), (may(31), None), (may(31), "brand new")],
)
def test_predictions_are_robust_to_burst_of_duplicate_events(
    spark, sample, burst_day, new_product
):
    inputs = Inputs(spark, sample)
    views, ads = inputs["product_views"], inputs["ads_views"]
    advertiser, product, _ = (
        views.groupBy("advertiser_id", "product_id")
        .count()
        .dropna()
        .sort("count")
        .tail(1)[0]
    )
    values = (advertiser, new_product or product, "impression", burst_day)
    burst = spark.range(50_000).select(
        [F.lit(value).alias(name) for name, value in zip(ads.columns, values)]
    )
    views, ads = views.unionByName(burst.drop("type")), ads.unionByName(burst)

    forecast = predictions.forecast_views(views, may(31)).agg(
        F.sum("forecast_views"), F.sum("actual_views")
    )
    expected_clicks = F.sum(F.col("impressions") * F.col("predicted_ctr"))
    clicks = predictions.predict_click_rates(union_log_events(views, ads), may(31)).agg(
        expected_clicks, F.sum("clicks")
    )
    for predicted, actual in (forecast.first(), clicks.first()):
        assert predicted == pytest.approx(actual, rel=0.2)


def perturb_future_events(events):
    """Triple the events from June 1 onward, replacing one product ID with an unseen ID in the last copy."""
    future_events = events.where(F.col("date") >= june(1))
    return events.unionByName(future_events).unionByName(
        future_events.replace("p00001", "brand new", "product_id")
    )


def test_future_events_do_not_leak_into_predictions(awkward):
    advertisers = awkward["advertiser_ids"]
    cases = [
        (awkward.events(), lambda df: predictions.predict_click_rates(df, may(31))),
        (awkward["product_views"], lambda df: predictions.forecast_views(df, may(31))),
        (
            awkward.events(),
            lambda df: predictions.recommend_by_expected_clicks(
                df, advertisers, may(31)
            ),
        ),
    ]
    for events, predict in cases:
        original, perturbed = (
            result.where("product_id <> 'brand new'").select(
                "advertiser_id", "product_id", result.columns[-1]
            )
            for result in (predict(events), predict(perturb_future_events(events)))
        )
        assert_rows(perturbed, collect_sorted_rows(original))


def test_predicted_ctr_uses_full_event_history(spark):
    old_date = date(2019, 3, 31)
    impressions = [
        ("A", product, "impression", day, 1000)
        for product in ("liked", "ignored")
        for day in (old_date, june(1))
    ]
    ads = make_df(
        spark,
        ADS_VIEWS_SCHEMA,
        repeated(*impressions, ("A", "liked", "click", old_date, 500)),
    )
    predicted = predictions.predict_click_rates(
        union_log_events(make_df(spark, PRODUCT_VIEWS_SCHEMA, []), ads), may(31)
    )
    rates = dict(predicted.select("product_id", "predicted_ctr").collect())
    assert rates["liked"] > 0.45 and rates["ignored"] < 0.01


def test_correction_is_regularized_for_small_samples_and_logs_constant_labels(
    spark, caplog
):
    def fit_predict(labels):
        examples = make_df(
            spark, "label double, feature double", list(zip(labels, [0.0, 1.0, 2.0]))
        )
        correction = fit_correction(
            examples, "gaussian", F.col("label"), F.lit(0.0), [F.col("feature")]
        )
        return sorted(row[0] for row in examples.select(correction).collect())

    low, _, high = fit_predict([4.0, 5.0, 9.0])
    assert 0 < low < high < 2 and not caplog.text
    assert (
        fit_predict([5.0] * 3) == [0, 0, 0] and "no gaussian correction" in caplog.text
    )


def test_predicted_ctr_is_valid_probability_on_cold_start(awkward):
    rows = predictions.predict_click_rates(
        awkward.events().where(F.col("date") >= june(1)), may(31)
    ).collect()
    assert rows and all(0 < row.predicted_ctr < 1 for row in rows)


def test_predicted_ctr_is_calibrated_with_one_week_of_history(spark, sample):
    events = Inputs(spark, sample).events().where(F.col("date") > may(24))
    expected_clicks = F.sum(F.col("impressions") * F.col("predicted_ctr"))
    predicted, actual = (
        predictions.predict_click_rates(events, may(31))
        .agg(expected_clicks, F.sum("clicks"))
        .first()
    )
    assert predicted == pytest.approx(actual, rel=0.3)


def test_segments_have_low_inertia_and_are_ordered_by_advertiser_size(spark, sample):
    result = learned.advertiser_segments(spark, sample)
    aggregates = "sum(product_views)::BIGINT, sum(impressions)::BIGINT, sum(clicks)::BIGINT, count(*)"
    profiles_sql = f"SELECT advertiser_id, {aggregates} FROM ({traffic_sql.PRODUCT_FUNNEL}) GROUP BY ALL"
    assert_rows(result.drop("segment"), run_sql(profiles_sql, sample)[1])
    table = np.array([row[1:] for row in collect_sorted_rows(result)])
    log_features = np.log1p(table[:, :4])
    labels = table[:, 4]
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert ((points - centroids[labels]) ** 2).sum() <= 0.45 * (points**2).sum()
    assert (nearest == labels).mean() >= 0.95
    assert list(centroids.sum(axis=1)) == sorted(centroids.sum(axis=1))

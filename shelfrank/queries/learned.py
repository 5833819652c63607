"""Fitted models. These have no SQL equivalent, so the tests use brute force and held-out accuracy instead."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfrank.learning import consensus, day_effects, predictions, prior, segments
from shelfrank.operators.events import active_totals, ad_events
from shelfrank.queries.defaults import RUN_DATE
from shelfrank.sources.inputs import Inputs


def fit_ctr_prior(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Smooth each product's CTR with a beta prior fitted to all products."""
    inputs = Inputs(spark, data_dir)
    return prior.smooth_ctr(
        active_totals(
            ad_events(inputs["ads_views"]), inputs["advertiser_ids"], run_date
        )
    )


def day_adjusted_ctr(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Adjust each product's CTR for advertiser-level day effects."""
    inputs = Inputs(spark, data_dir)
    return day_effects.day_adjusted_ctr(
        inputs["ads_views"], inputs["advertiser_ids"], run_date
    )


def consensus_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each advertiser's recent lists into a stable consensus ranking using pairwise comparisons."""
    return consensus.consensus_ranking(Inputs(spark, data_dir)["recommendations"])


def click_rate_model(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Predict each product's click probability from data up to the run date, and compare it with the following week."""
    return predictions.predict_click_rates(Inputs(spark, data_dir).events(), run_date)


def forecast_product_views(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each product's forecast and actual views for the week after the run date."""
    return predictions.forecast_views(
        Inputs(spark, data_dir)["product_views"], run_date
    )


def learned_recommendations(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Recommend products with a third model that ranks by expected clicks in the week after the run date."""
    inputs = Inputs(spark, data_dir)
    return predictions.recommend_by_expected_clicks(
        inputs.events(), inputs["advertiser_ids"], run_date
    )


def advertiser_segments(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Cluster active advertisers into five segments by traffic, clicks and catalogue size."""
    inputs = Inputs(spark, data_dir)
    return segments.segment_advertisers(
        inputs.events(), inputs["advertiser_ids"], run_date
    )

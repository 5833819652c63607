"""Ranking history and evaluation metrics for published recommendations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators import evaluation, list_history
from shelfrank.queries.defaults import RUN_DATE, WEEK_BEFORE_RUN
from shelfrank.sources.inputs import Inputs


def ranking_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store's change feed: products added, removed or re-ranked since the previous list."""
    return list_history.ranking_changes(Inputs(spark, data_dir)["recommendations"])


def ranking_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per streak of consecutive run dates on which a product appeared in a list."""
    return list_history.ranking_streaks(Inputs(spark, data_dir)["recommendations"])


def model_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the product overlap and rank correlation between the two models."""
    return list_history.model_rank_correlation(
        Inputs(spark, data_dir)["recommendations"]
    )


def next_day_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of the next day's views and clicks that went to recommended products."""
    inputs = Inputs(spark, data_dir)
    return evaluation.next_day_hit_rate(inputs["recommendations"], inputs.events())


def ctr_by_published_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CTR by the product's published rank as of each ad event."""
    inputs = Inputs(spark, data_dir)
    return evaluation.ctr_by_published_rank(
        inputs["recommendations"], inputs["ads_views"]
    )


def backtest_models(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Score both models' recommendations as of the run date against the following week's clicks."""
    inputs = Inputs(spark, data_dir)
    return evaluation.backtest(inputs.events(), inputs["advertiser_ids"], run_date)


def tune_window_length(
    spark: SparkSession,
    data_dir: str,
    start_date: date = WEEK_BEFORE_RUN,
    end_date: date = RUN_DATE,
) -> DataFrame:
    """Compute the views model's next-day hit rate over a grid of window and list lengths, flagging the best windows."""
    inputs = Inputs(spark, data_dir)
    return evaluation.tune_window_length(
        inputs["product_views"], inputs["advertiser_ids"], start_date, end_date
    )

"""Queries for the recommendation models and their variants."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfrank.constants import LIST_LENGTH, WINDOW_DAYS
from shelfrank.operators import models, variants
from shelfrank.queries.defaults import RUN_DATE
from shelfrank.sources.inputs import Inputs
from shelfrank.sources.stages import write_stage
from shelfrank.workspace import new_scratch_path


def top_products(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    days: int = WINDOW_DAYS,
    k: int = LIST_LENGTH,
    output: str | None = None,
) -> DataFrame:
    """Rank each active advertiser's products by views and write the top ``k`` as a stage output."""
    inputs = Inputs(spark, data_dir)
    ranking_df = models.top_products(
        inputs["product_views"], inputs["advertiser_ids"], run_date, days, k
    )
    return write_stage(ranking_df, output or new_scratch_path(spark, "top-products"))


def top_ctr(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    days: int = WINDOW_DAYS,
    k: int = LIST_LENGTH,
    output: str | None = None,
) -> DataFrame:
    """The click-through model: each active advertiser's highest-CTR products, saved as a stage output."""
    inputs = Inputs(spark, data_dir)
    ranking_df = models.top_ctr(
        inputs["ads_views"], inputs["advertiser_ids"], run_date, days, k
    )
    return write_stage(ranking_df, output or new_scratch_path(spark, "top-ctr"))


def rankings_with_metrics(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return both models' rankings with the underlying metrics that explain each published rank."""
    inputs = Inputs(spark, data_dir)
    return models.build_rankings_with_metrics(
        inputs.events(), inputs["advertiser_ids"], run_date
    )


def product_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-time impressions, clicks and CTR for active advertisers' products that have impressions."""
    inputs = Inputs(spark, data_dir)
    return models.product_ctr(inputs["ads_views"], inputs["advertiser_ids"])


def best_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active advertiser's most viewed product of all time."""
    inputs = Inputs(spark, data_dir)
    return models.get_most_viewed_product(
        inputs["product_views"], inputs["advertiser_ids"]
    )


def best_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product with the highest all-time CTR for each active advertiser."""
    inputs = Inputs(spark, data_dir)
    return models.best_ctr(inputs["ads_views"], inputs["advertiser_ids"])


def tied_best_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all products with an all-time best score, to show where a tie-break decides the top pick."""
    inputs = Inputs(spark, data_dir)
    return models.get_best_products_with_ties(
        inputs["product_views"], inputs["ads_views"], inputs["advertiser_ids"]
    )


def multi_window_top_products(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Rank products by views over daily, weekly and monthly windows."""
    inputs = Inputs(spark, data_dir)
    return variants.rank_by_views_per_window(
        inputs["product_views"], inputs["advertiser_ids"], run_date
    )


def trending_products(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Rank each active advertiser's products by week-over-week increase in views."""
    inputs = Inputs(spark, data_dir)
    return variants.rank_trending_products(
        inputs["product_views"], inputs["advertiser_ids"], run_date
    )


def confident_ctr_ranking(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Rank products by the Wilson lower bound of CTR, which penalizes low impression counts."""
    inputs = Inputs(spark, data_dir)
    return variants.rank_by_ctr_lower_bound(
        inputs["ads_views"], inputs["advertiser_ids"], run_date
    )


def blended_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend both models' latest rankings into one ranking per advertiser."""
    return variants.blend_rankings(Inputs(spark, data_dir)["recommendations"])

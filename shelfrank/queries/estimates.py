"""Approximate reports computed from sketches and samples."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators import sketches
from shelfrank.queries.defaults import FIRST_RUN_DATE, LAST_EVENT_DATE, RUN_DATE
from shelfrank.sources.inputs import Inputs
from shelfrank.sources.stages import write_stage
from shelfrank.workspace import new_scratch_path


def approx_catalog_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct products viewed, advertised, or either, per advertiser."""
    inputs = Inputs(spark, data_dir)
    return sketches.estimate_catalog_sizes(inputs["product_views"], inputs["ads_views"])


def approx_rolling_reach(
    spark: SparkSession,
    data_dir: str,
    start_date: date = FIRST_RUN_DATE,
    end_date: date = LAST_EVENT_DATE,
    output: str | None = None,
) -> DataFrame:
    """Estimate the distinct advertisers and products shown in each trailing window from saved daily sketches."""
    daily_sketches_df = sketches.daily_reach(Inputs(spark, data_dir)["ads_views"])
    saved_sketches_df = write_stage(
        daily_sketches_df, output or new_scratch_path(spark, "daily-reach")
    )
    return sketches.estimate_rolling_reach(saved_sketches_df, start_date, end_date)


def approx_top_products(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Estimate each active advertiser's most viewed products using bounded memory per advertiser."""
    inputs = Inputs(spark, data_dir)
    return sketches.estimate_frequent_products(
        inputs["product_views"], inputs["advertiser_ids"], run_date
    )


def approx_product_quantiles(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Estimate quantiles of views, impressions and CTR across all products, as a benchmark for advertisers."""
    return sketches.estimate_product_quantiles(
        Inputs(spark, data_dir).events(), run_date
    )


def sampled_advertiser_ctr(
    spark: SparkSession, data_dir: str, seed: int = 0, output: str | None = None
) -> DataFrame:
    """Save all clicks and a weighted 10% sample of impressions, and estimate each advertiser's CTR from them."""
    ads_df = Inputs(spark, data_dir)["ads_views"]
    sample_df = write_stage(
        sketches.sample_impressions(ads_df, seed),
        output or new_scratch_path(spark, "ad-sample"),
    )
    return sketches.estimate_ctr_from_sample(sample_df, ads_df)

"""Traffic reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators import traffic
from shelfrank.queries.defaults import RUN_DATE
from shelfrank.sources.inputs import Inputs


def product_funnel(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare site views with ad impressions and clicks to find popular but under-advertised products."""
    inputs = Inputs(spark, data_dir)
    return traffic.compute_product_funnel(
        inputs.events(), inputs["advertiser_ids"], run_date
    )


def view_concentration(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Rank all viewed products per active advertiser and compute the cumulative share of views."""
    inputs = Inputs(spark, data_dir)
    return traffic.compute_view_concentration(
        inputs["product_views"], inputs["advertiser_ids"], run_date
    )


def rolling_product_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily time series of impressions, clicks and rolling CTR for each product."""
    return traffic.compute_rolling_product_ctr(Inputs(spark, data_dir)["ads_views"])


def ctr_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days with anomalous CTR per advertiser, which may indicate bots or broken tracking."""
    return traffic.ctr_anomalies(Inputs(spark, data_dir)["ads_views"])


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by advertiser and week, with subtotals and a grand total."""
    return traffic.compute_traffic_rollup(Inputs(spark, data_dir).events())


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize late-event delays per advertiser and count events that arrived too late for any window."""
    return traffic.profile_late_arrivals(Inputs(spark, data_dir)["late_events"])

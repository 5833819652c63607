"""Streaming jobs, each run until all available input has been processed.

Rerunning a job with the same ``output`` resumes it and processes only the files added since the last run.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfrank.queries.defaults import LAST_EVENT_DATE
from shelfrank.sources.inputs import Inputs
from shelfrank.streaming import ingest, rankings, requests, traffic
from shelfrank.workspace import new_scratch_path


def active_ad_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append active advertisers' ad events to a table as they arrive."""
    inputs = Inputs(spark, data_dir)
    path = output or new_scratch_path(spark, "active-events")
    return ingest.active_events(
        inputs.stream("ads_views"), inputs["advertiser_ids"], path
    ).catch_up()


def upload_tally(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count uploaded lines and files per log and event date."""
    inputs = Inputs(spark, data_dir)
    path = output or new_scratch_path(spark, "uploads")
    return ingest.upload_tally(
        inputs.stream("csv_objects"), f"{path}/tally", f"{path}/quarantine"
    ).catch_up()


def daily_leaders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a leaderboard of each advertiser's most viewed products per day."""
    inputs = Inputs(spark, data_dir)
    path = output or new_scratch_path(spark, "leaders")
    return rankings.daily_leaders(inputs.stream("product_views"), path).catch_up()


def published_rankings(
    spark: SparkSession,
    data_dir: str,
    run_date: date = LAST_EVENT_DATE,
    output: str | None = None,
) -> DataFrame:
    """Run the daily pipeline as a stream, republishing ``run_date``'s rankings as events arrive in either log."""
    inputs = Inputs(spark, data_dir)
    path = output or new_scratch_path(spark, "store")
    views_df = inputs.stream("product_views")
    ads_df = inputs.stream("ads_views")
    return rankings.build_rankings_job(
        views_df, ads_df, inputs["advertiser_ids"], path, run_date
    ).catch_up()


def sliding_ctr(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each advertiser's CTR over sliding windows."""
    inputs = Inputs(spark, data_dir)
    path = output or new_scratch_path(spark, "sliding-ctr")
    return traffic.sliding_ctr(inputs.stream("ads_views"), path).catch_up()


def clicks_with_views(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join clicks to subsequent product views to identify clicked products with no page visits."""
    inputs = Inputs(spark, data_dir)
    path = output or new_scratch_path(spark, "clicks-with-views")
    return traffic.clicks_with_views(
        inputs.stream("ads_views"), inputs.stream("product_views"), path
    ).catch_up()


def product_registry(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each product's first and last view dates and distinct days viewed from the view stream."""
    inputs = Inputs(spark, data_dir)
    path = output or new_scratch_path(spark, "registry")
    return traffic.product_registry(inputs.stream("product_views"), path).catch_up()


def request_health(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count total and not-found API requests per hour and endpoint."""
    inputs = Inputs(spark, data_dir)
    path = output or new_scratch_path(spark, "request-health")
    return requests.request_health(
        inputs.stream("api_requests"), inputs["recommendations"], path
    ).catch_up()


def request_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each advertiser's API requests."""
    inputs = Inputs(spark, data_dir)
    path = output or new_scratch_path(spark, "sessions")
    return (
        requests.request_sessions(inputs.stream("api_requests"), path)
        .catch_up()
        .drop("end_date")
    )

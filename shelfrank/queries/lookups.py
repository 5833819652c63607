"""Queries that build the lookup service's responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators import lookups, statistics
from shelfrank.operators.events import union_datasets
from shelfrank.plans import exports
from shelfrank.sources.inputs import Inputs
from shelfrank.workspace import new_scratch_path


def latest_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current list for each logged recommendation request, or a not-found row."""
    inputs = Inputs(spark, data_dir)
    return lookups.answer_recommendations(
        inputs["api_requests"], inputs["recommendations"]
    )


def recommendation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recent rankings for each advertiser with a history request, or a not-found row."""
    inputs = Inputs(spark, data_dir)
    return lookups.answer_histories(inputs["api_requests"], inputs["recommendations"])


def all_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history response for every advertiser with recent rankings, whether or not it was requested."""
    return lookups.get_histories(Inputs(spark, data_dir)["recommendations"])


def model_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products recommended by both models, per recent date and advertiser."""
    return statistics.model_overlap(Inputs(spark, data_dir)["recommendations"])


def store_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the statistics response as JSON and read it back as one row per entry in its three sections."""
    store_df = Inputs(spark, data_dir)["recommendations"]
    sections = exports.export_stats(
        store_df, output or new_scratch_path(spark, "stats")
    )
    quantity = F.coalesce("total_advertisers", statistics.OVERLAP).alias("quantity")
    return union_datasets(**sections).select(
        F.col("dataset").alias("section"), "date", "advertiser_id", quantity
    )


def stats_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nested statistics response as one JSON document per page."""
    return statistics.pages(Inputs(spark, data_dir)["recommendations"])


def response_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the JSON response bodies of all current lists for caching, and read them back."""
    store_df = Inputs(spark, data_dir)["recommendations"]
    return exports.export_responses(
        store_df, output or new_scratch_path(spark, "responses")
    )


def replay_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each lookup as of its request time, and find the older list a failed lookup could have fallen back to."""
    inputs = Inputs(spark, data_dir)
    return lookups.replay(inputs["api_requests"], inputs["recommendations"])


def fallback_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active advertiser's latest lists in the lookback window, as a fallback if the latest run skipped it."""
    inputs = Inputs(spark, data_dir)
    return lookups.get_lists_with_fallback(
        inputs["recommendations"], inputs["advertiser_ids"]
    )

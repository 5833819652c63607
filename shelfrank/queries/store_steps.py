"""Intermediate publishing and serving steps, exposed as separate queries for debugging lookup results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.constants import DAILY_MODELS, WINDOW_DAYS
from shelfrank.functions.dates import format_iso_date
from shelfrank.functions.text import to_json_record
from shelfrank.operators import lists, lookups, merges, statistics
from shelfrank.schemas import LIST_KEY, PRODUCT_DAY_KEY
from shelfrank.sources.inputs import Inputs


def new_staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows whose product is not yet in the corresponding stored list."""
    inputs = Inputs(spark, data_dir)
    return merges.find_new_rows(
        inputs["recommendations"], inputs["staging_recommendations"]
    )


def unstaged_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rows whose date is not in the staged batch."""
    inputs = Inputs(spark, data_dir)
    return merges.anti_join(
        inputs["recommendations"], inputs["staging_recommendations"], ["date"]
    )


def latest_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest date in the store, which lookups are served from."""
    return lists.latest_date(_read_recommendations(spark, data_dir))


def latest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows for the latest date, which serve recommendation lookups."""
    return lists.filter_latest_date(_read_recommendations(spark, data_dir))


def recent_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows within the history lookup window."""
    return lists.filter_recent_dates(_read_recommendations(spark, data_dir))


def servable_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each current list as a readiness check. Raise ``NotFound`` if there are no lists."""
    latest_df = lookups.require_rows(
        latest_rows(spark, data_dir), "the store holds no dated list"
    )
    return latest_df.groupBy(*LIST_KEY).agg(F.count("*").alias("row_count"))


def recent_products_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily model's recently recommended products, the inputs to the model overlap metric."""
    return (
        recent_rows(spark, data_dir)
        .where(F.col("model").isin(*DAILY_MODELS))
        .select("model", *PRODUCT_DAY_KEY)
    )


def shared_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products recommended by both models on the same date, across the whole store."""
    return statistics.model_pairs(_read_recommendations(spark, data_dir))


def total_advertisers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct advertisers in the store."""
    return statistics.total_advertisers(_read_recommendations(spark, data_dir))


def available_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct dates in the store."""
    return statistics.available_dates(_read_recommendations(spark, data_dir))


def rows_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows per date and advertiser."""
    return (
        _read_recommendations(spark, data_dir)
        .groupBy("date", "advertiser_id")
        .agg(F.count("*").alias("row_count"))
    )


def list_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored list's key with the start date of its lookback window."""
    list_keys_df = _read_recommendations(spark, data_dir).select(*LIST_KEY).distinct()
    return list_keys_df.withColumn("window_start", F.date_sub("date", WINDOW_DAYS))


def rows_with_text_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rows with dates formatted as ISO strings, as in API responses."""
    return _read_recommendations(spark, data_dir).withColumn(
        "date", format_iso_date("date")
    )


def history_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each history row to the JSON object used in API responses."""
    record = to_json_record("date", "product_id", "ranking").alias("record")
    return lookups.get_histories(_read_recommendations(spark, data_dir)).select(
        "advertiser_id", record
    )


def list_calendars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the dates that have a stored list into a JSON array per advertiser and model."""
    return lists.list_dates(_read_recommendations(spark, data_dir)).withColumn(
        "dates", F.to_json("dates")
    )


def _read_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir)["recommendations"]

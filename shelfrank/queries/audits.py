"""Data-quality reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators import audits
from shelfrank.operators.models import recommend
from shelfrank.queries.defaults import LAST_EVENT_DATE, RUN_DATE
from shelfrank.sources.inputs import Inputs


def log_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows that are excluded from rankings or invalid for the serving table, per log and advertiser."""
    inputs = Inputs(spark, data_dir)
    return audits.audit_log_quality(inputs["product_views"], inputs["ads_views"])


def active_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the active list against the logs for advertisers that lack events or are inactive, misspelt or duplicated."""
    inputs = Inputs(spark, data_dir)
    return audits.audit_active_list(
        inputs["advertiser_ids"], inputs["product_views"], inputs["ads_views"]
    )


def store_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored lists that violate integrity constraints the store does not enforce."""
    return audits.audit_store_integrity(Inputs(spark, data_dir)["recommendations"])


def stale_advertisers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active advertisers whose lookup would currently fail, with the date of their latest list."""
    inputs = Inputs(spark, data_dir)
    return audits.find_stale_advertisers(
        inputs["advertiser_ids"], inputs["recommendations"]
    )


def reconcile_store_with_logs(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare the run date's stored lists with lists recomputed from the current logs."""
    inputs = Inputs(spark, data_dir)
    stored_df = inputs["recommendations"].where(F.col("date") == run_date)
    return audits.reconcile(
        stored_df, recommend(inputs.events(), inputs["advertiser_ids"], run_date)
    )


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each catalogue ever recommended, and count recommended products missing from the logs."""
    inputs = Inputs(spark, data_dir)
    return audits.catalog_coverage(
        inputs["product_views"], inputs["ads_views"], inputs["recommendations"]
    )


def retired_recommendations(
    spark: SparkSession, data_dir: str, run_date: date = LAST_EVENT_DATE
) -> DataFrame:
    """Find currently recommended products with no events for over a week as of the run date."""
    inputs = Inputs(spark, data_dir)
    return audits.find_retired_recommendations(
        inputs["recommendations"], inputs.events(), run_date
    )


def repaired_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a repaired version of each invalid stored list, or the reason it cannot be repaired."""
    return audits.repair_report(Inputs(spark, data_dir)["recommendations"])

"""Tests that peak task memory stays bounded as input size grows. All test data is synthetic."""

from pyspark.sql import functions as F

from shelfrank.learning import predictions
from shelfrank.operators import list_history
from tests.support import may, measured, settings

SMALL_TASKS = {"spark.shelfrank.rowsPerTask": "10000"}


def measure_memory_growth(spark, build_input, transform):
    """Return the increase in peak task memory, in MB, as a single-partition input grows from 30,000 to 300,000 rows."""
    peak_bytes = []
    for num_rows in (30_000, 300_000):
        with settings(spark, SMALL_TASKS), measured(spark) as metrics:
            transform(build_input(spark.range(num_rows, numPartitions=1))).write.format(
                "noop"
            ).mode("overwrite").save()
        peak_bytes.append(metrics.task_memory)
    return (peak_bytes[1] - peak_bytes[0]) / 1e6


def events(numbers):
    return numbers.select(
        (F.col("id") % 500).cast("string").alias("advertiser_id"),
        F.col("id").cast("string").alias("product_id"),
        F.date_sub(F.lit(may(31)), F.when(F.col("id") < 100, 0).otherwise(60)).alias(
            "date"
        ),
        *[
            F.lit(1).cast("long").alias(name)
            for name in ("product_views", "impressions", "clicks")
        ],
    )


def store(numbers):
    return numbers.select(
        F.date_add(F.lit(may(1)), (F.col("id") % 3).cast("int")).alias("date"),
        (F.col("id") % 499).cast("string").alias("advertiser_id"),
        F.col("id").cast("string").alias("product_id"),
        (F.col("id") % 20).cast("int").alias("ranking"),
        F.when(F.col("id") % 2 == 0, "top_products")
        .otherwise("top_ctr")
        .alias("model"),
    )


def test_recommend_by_expected_clicks_has_bounded_task_memory(spark):
    advertisers_df = spark.range(500).select(
        F.col("id").cast("string").alias("advertiser_id")
    )
    assert (
        measure_memory_growth(
            spark,
            events,
            lambda df: predictions.recommend_by_expected_clicks(
                df, advertisers_df, may(31)
            ),
        )
        < 4
    )


def test_ranking_changes_has_bounded_task_memory(spark):
    assert measure_memory_growth(spark, store, list_history.ranking_changes) < 4


def test_rank_correlation_has_bounded_task_memory(spark):
    assert measure_memory_growth(spark, store, list_history.model_rank_correlation) < 4


def test_forecast_views_has_bounded_task_memory(spark):
    assert (
        measure_memory_growth(
            spark, events, lambda df: predictions.forecast_views(df, may(31))
        )
        < 4
    )

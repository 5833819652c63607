"""Approximate aggregations with fixed-size state per group, which shuffle summaries instead of full catalogues.

IDs are hashed before being added to a HyperLogLog sketch, which would otherwise ignore empty strings.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.constants import CLICK, IMPRESSION, LIST_LENGTH, WINDOW_DAYS
from shelfrank.functions.dates import in_window, window_end_dates
from shelfrank.functions.nulls import all_not_null
from shelfrank.functions.rates import ctr, total
from shelfrank.operators.events import filter_active_lists, window_totals
from shelfrank.operators.ranking import top_k
from shelfrank.schemas import ADVERTISER_KEY, PRODUCT_KEY, PRODUCT_DAY_KEY


def estimate_catalog_sizes(
    views: DataFrame, ads: DataFrame, precision: int = 13
) -> DataFrame:
    """Estimate the number of distinct products viewed, advertised, or either, per advertiser.

    The standard error is about ``1.04 / sqrt(2 ** precision)``, or 1.1% by default. Small catalogues use a
    sparse sketch, which is compact and nearly exact.
    """
    viewed_df, advertised_df = (
        log_df.where(all_not_null(PRODUCT_KEY)).select(
            *ADVERTISER_KEY, F.xxhash64("product_id").alias(name)
        )
        for name, log_df in {"viewed": views, "advertised": ads}.items()
    )
    return (
        viewed_df.unionByName(advertised_df, allowMissingColumns=True)
        .groupBy(*ADVERTISER_KEY)
        .agg(
            *[
                F.hll_sketch_agg(name, precision).alias(name)
                for name in ("viewed", "advertised")
            ]
        )
        .select(
            *ADVERTISER_KEY,
            F.hll_sketch_estimate("viewed").alias("viewed_products"),
            F.hll_sketch_estimate("advertised").alias("advertised_products"),
            F.hll_sketch_estimate(F.hll_union("viewed", "advertised")).alias(
                "all_products"
            ),
        )
    )


def daily_reach(ads: DataFrame, precision: int = 15) -> DataFrame:
    """Aggregate impressions per date into a count and mergeable HyperLogLog sketches of advertisers and products."""
    return (
        ads.where((F.col("type") == IMPRESSION) & all_not_null(PRODUCT_DAY_KEY))
        .groupBy("date")
        .agg(
            F.count("*").alias("impressions"),
            F.hll_sketch_agg(F.xxhash64(*ADVERTISER_KEY), precision).alias(
                "advertisers"
            ),
            F.hll_sketch_agg(F.xxhash64(*PRODUCT_KEY), precision).alias("products"),
        )
    )


def estimate_rolling_reach(
    summaries: DataFrame, start_date: date, end_date: date, days: int = WINDOW_DAYS
) -> DataFrame:
    """Estimate reach for each trailing window ending in the date range, using only ``daily_reach`` output."""
    distinct_counts = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("advertisers", "products")
    ]
    return (
        summaries.where(F.col("date").between(start_date - timedelta(days), end_date))
        .withColumn("date", F.explode(window_end_dates(days)))
        .where(F.col("date").between(start_date, end_date))
        .groupBy("date")
        .agg(F.sum("impressions").alias("impressions"), *distinct_counts)
    )


def estimate_frequent_products(
    views: DataFrame,
    advertisers: DataFrame,
    end_date: date,
    days: int = WINDOW_DAYS,
    k: int = LIST_LENGTH,
    num_counters: int = 3_000,
) -> DataFrame:
    """Estimate each active advertiser's most viewed products with a fixed-size frequent-items sketch.

    The error is at most ``2.7 / num_counters`` of the advertiser's views, and the sketch only reports products above
    that bound. To fill the list when views are nearly uniform, products are also hashed into ``k`` buckets that each
    keep one fallback product. A fallback's true count is below twice the error bound and is estimated as 1.
    """
    viewed_df = views.where(in_window(end_date, days) & all_not_null(PRODUCT_KEY))
    # The sketch only drops products when they outnumber its counters, which is enough to fill every bucket.
    sketch = F.call_function(
        "approx_top_k", F.col("product_id"), F.lit(k), F.lit(max(num_counters, 50 * k))
    )
    bucket_products = F.array(
        *[
            F.min(F.when(F.col("slot") == bucket, F.col("product_id")))
            for bucket in range(k)
        ]
    )
    sketches_df = (
        viewed_df.withColumn("slot", F.pmod(F.xxhash64("product_id"), F.lit(k)))
        .groupBy(*ADVERTISER_KEY)
        .agg(
            sketch.alias("top"),
            F.array_compact(bucket_products).alias("fillers"),
            F.count("*").alias("total_views"),
        )
    )
    fallback_ids = F.array_except("fillers", "top.item")
    fallback_items = F.transform(
        fallback_ids,
        lambda product: F.struct(product.alias("item"), F.lit(1).alias("count")),
    )
    candidates_df = filter_active_lists(sketches_df, advertisers).select(
        *ADVERTISER_KEY,
        F.inline(F.concat("top", fallback_items)).alias(
            "product_id", "estimated_views"
        ),
        "total_views",
    )
    ranked_df = top_k(candidates_df, ADVERTISER_KEY, "estimated_views", k)
    return ranked_df.select(
        *ADVERTISER_KEY, "ranking", "product_id", "estimated_views", "total_views"
    )


def estimate_product_quantiles(
    events: DataFrame,
    end_date: date,
    days: int = WINDOW_DAYS,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate quantiles of views, impressions and CTR across all products, with a rank error of ``1 / accuracy``."""
    metrics = [
        F.nullifzero(name).cast("double").alias(name)
        for name in ("product_views", "impressions")
    ]
    estimates = F.percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        window_totals(events, end_date, days)
        .unpivot([], [*metrics, ctr().alias("ctr")], "metric", "value")
        .where(F.isnotnull("value"))
        .groupBy("metric")
        .agg(
            F.count("*").alias("products"),
            F.map_from_arrays(F.lit(list(percentiles)), estimates).alias("found"),
        )
        .select("metric", "products", F.explode("found").alias("percent", "estimate"))
        .select("metric", "percent", "products", "estimate")
    )


def sample_impressions(
    ads: DataFrame, seed: int, downsample_factor: int = 10
) -> DataFrame:
    """Sample impressions with probability ``1 / downsample_factor``, keeping all clicks.

    ``weight`` is the inverse sampling probability. Duplicate rows are separate events, so rows are sampled
    independently rather than by a hash of their values. Write the sample to storage before reusing it.
    """
    is_click = F.col("type") == CLICK
    sampled_df = _filter_valid_ad_events(ads).where(
        is_click | (F.rand(seed) < 1 / downsample_factor)
    )
    return sampled_df.withColumn(
        "weight", F.when(is_click, 1).otherwise(downsample_factor)
    )


def estimate_ctr_from_sample(sample: DataFrame, ads: DataFrame) -> DataFrame:
    """Estimate each advertiser's CTR from the sample. ``ads`` supplies the advertisers with no sampled rows."""
    is_impression = F.col("type") == IMPRESSION
    all_advertisers_df = _filter_valid_ad_events(ads).select(*ADVERTISER_KEY)
    return (
        sample.unionByName(all_advertisers_df, allowMissingColumns=True)
        .groupBy(*ADVERTISER_KEY)
        .agg(
            F.count_if(~is_impression).alias("clicks"),
            F.count_if(is_impression).alias("kept_impressions"),
            ctr(F.count_if(~is_impression), total("weight", is_impression)).alias(
                "estimated_ctr"
            ),
        )
    )


def _filter_valid_ad_events(ads: DataFrame) -> DataFrame:
    return ads.where(
        F.col("type").isin(IMPRESSION, CLICK) & all_not_null(ADVERTISER_KEY)
    )

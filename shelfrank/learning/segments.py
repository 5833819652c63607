"""Advertiser segmentation with k-means clustering."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.constants import WINDOW_DAYS
from shelfrank.operators.events import filter_active_lists, window_totals
from shelfrank.schemas import ADVERTISER_KEY, COUNT_COLUMNS
from shelfrank.workspace import materialize

FEATURE_COLUMNS = (*COUNT_COLUMNS, "products")


def segment_advertisers(
    events: DataFrame,
    advertisers: DataFrame,
    end_date: date,
    days: int = WINDOW_DAYS,
    num_segments: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Cluster the active advertisers by views, impressions, clicks and catalogue size with k-means.

    The features span orders of magnitude, so they are log-transformed and standardised. Segments are
    numbered from 0 by the sum of their centroid's coordinates, which keeps labels comparable across runs.
    """
    sums = [F.sum(name).alias(name) for name in COUNT_COLUMNS]
    totals = (
        window_totals(events, end_date, days)
        .groupBy(*ADVERTISER_KEY)
        .agg(*sums, F.count("*").alias("products"))
    )
    profiles = materialize(
        filter_active_lists(totals, advertisers), "advertiser-profiles"
    )
    log_features = [F.log1p(name) for name in FEATURE_COLUMNS]
    moments = profiles.agg(
        *[F.struct(F.avg(value), F.stddev_pop(value)) for value in log_features]
    ).first()
    scaled_features = [
        (value - mean) / stddev
        for value, (mean, stddev) in zip(log_features, moments)
        if stddev
    ]
    if not scaled_features:
        return profiles.withColumn("segment", F.lit(0))
    features_df = profiles.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=1e-2).fit(features_df)
    centroid_sums = [centroid.sum() for centroid in model.clusterCenters()]
    cluster_order = sorted(range(len(centroid_sums)), key=centroid_sums.__getitem__)
    segment = F.array_position(F.lit(cluster_order), F.col("prediction")) - 1
    return model.transform(features_df).select(
        *profiles.columns, segment.cast("int").alias("segment")
    )

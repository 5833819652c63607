"""On-demand jobs that write each advertiser's all-time best picks to tables with a primary key constraint."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.constants import BEST_PRODUCT
from shelfrank.errors import KeyViolation
from shelfrank.operators.merges import check_primary_key, anti_join
from shelfrank.operators.models import best_picks, get_most_viewed_product
from shelfrank.schemas import ADVERTISER_KEY, ADVERTISER_MODEL_KEY, BEST_PICKS_SCHEMA
from shelfrank.sources.inputs import Inputs
from shelfrank.sources.table import Table
from shelfrank.workspace import materialize

log = logging.getLogger(__name__)


def open_picks(spark: SparkSession, path: str) -> Table:
    """Open the picks table at ``path``, creating it if it does not exist."""
    return Table(spark, path, BEST_PICKS_SCHEMA, partition_by=None).create()


def append_unique(target: Table, batch: DataFrame, keys: Sequence[str]) -> None:
    """Append a batch, or raise ``KeyViolation`` without writing if it would violate the primary key."""
    version = target.version()
    check_primary_key(batch, keys, target.read(version=version))
    target.append(batch, based_on=version)


def run_best_snapshot(inputs: Inputs, snapshot_path: str) -> DataFrame:
    """Overwrite the snapshot with both picks for each active advertiser and return it."""
    picks = best_picks(
        inputs["product_views"], inputs["ads_views"], inputs["advertiser_ids"]
    )
    snapshot = open_picks(inputs.spark, snapshot_path)
    snapshot.overwrite(
        picks, before_commit=lambda df: check_primary_key(df, ADVERTISER_MODEL_KEY)
    )
    return snapshot.read()


def append_most_viewed(inputs: Inputs, target_path: str) -> DataFrame:
    """Append the most viewed product for each advertiser without a pick and return the target table's rows.

    The full batch is attempted first so that key conflicts with existing picks are logged.
    """
    target = open_picks(inputs.spark, target_path)
    picks = get_most_viewed_product(inputs["product_views"], inputs["advertiser_ids"])
    batch = materialize(picks.withColumn("model", F.lit(BEST_PRODUCT)), "picks")
    try:
        append_unique(target, batch, ADVERTISER_KEY)
    except KeyViolation as exc:
        log.info("%s; appending only the advertisers without a pick", exc)
        append_unique(
            target, anti_join(batch, target.read(), ADVERTISER_KEY), ADVERTISER_KEY
        )
    return target.read()

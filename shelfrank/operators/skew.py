"""Skew-aware joins for tables where a hot key, such as the largest advertiser, accounts for many of the rows."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 250_000
MAX_HOT_KEYS = 10_000
_BYTES_PER_ENTRY = 32
_MAX_BROADCAST_BYTES = 1 << 30


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_slice: int = ROWS_PER_BUCKET,
    rows_per_key: str | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a lookup table with few rows per key.

    Measuring the lookup's size triggers a Spark job. If it fits the session's broadcast threshold, it is broadcast
    to avoid shuffling ``df``; otherwise hot keys are salted. ``how`` is inner, left, left_semi or left_anti.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return join_salted(df, lookup_df, keys, how, rows_per_slice, rows_per_key, tasks)


def fits_broadcast(df: DataFrame, multiplier: int = 1) -> bool:
    """Whether the measured size of ``rows`` is within ``allowance`` times ``spark.sql.autoBroadcastJoinThreshold``."""
    max_bytes = min(
        multiplier * _get_broadcast_threshold(df.sparkSession), _MAX_BROADCAST_BYTES
    )
    if max_bytes <= 0:
        return False
    row_bytes = F.octet_length(F.struct("*").cast("string")) + _BYTES_PER_ENTRY
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_slice: int = ROWS_PER_BUCKET,
    rows_per_key: str | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Perform a shuffle join that salts the hot keys of ``df`` and replicates their lookup rows per salt value.

    Only the largest ``MAX_HOT_KEYS`` keys are salted, which bounds the broadcast. Keys beyond that limit each
    hold less than ``1 / MAX_HOT_KEYS`` of the rows. Rows are counted per key first, unless ``rows_per_key``
    names a lookup column containing these counts. ``tasks`` sets the number of partitions for the join.
    """
    key_counts_df = (
        lookup_df
        if rows_per_key
        else df.groupBy(*keys).agg(F.count("*").alias("_rows"))
    )
    hot_keys_df = F.broadcast(
        key_counts_df.select(
            *keys,
            F.ceil(F.col(rows_per_key or "_rows") / rows_per_slice).alias("_slices"),
        )
        .where(F.col("_slices") > 1)
        .orderBy(F.desc("_slices"), *keys)
        .limit(MAX_HOT_KEYS)
        .select(F.struct(*keys).alias("_key"), "_slices")
    )
    # Struct comparison treats null fields as equal, so hot null keys are salted too.
    is_hot_key = F.struct(*keys) == F.col("_key")
    num_buckets = F.coalesce("_slices", F.lit(1))
    # The partition ID spreads duplicate rows and, unlike a random salt, is deterministic across task retries.
    salt = F.pmod(F.xxhash64(*df.columns, F.spark_partition_id()), num_buckets)
    if how in ("left_semi", "left_anti"):
        lookup_df = lookup_df.select(*keys).distinct()
    left_df = df.join(hot_keys_df, is_hot_key, "left").select(
        *df.columns, salt.alias("_slice")
    )
    right_df = lookup_df.join(hot_keys_df, is_hot_key, "left").select(
        *lookup_df.columns,
        F.explode(F.sequence(F.lit(0), num_buckets - 1)).alias("_slice"),
    )
    if tasks:
        left_df, right_df = (
            side.repartition(tasks, *keys, "_slice") for side in (left_df, right_df)
        )
    # Force a sort-merge join, or Spark might still broadcast the lookup based on its compressed file size.
    return left_df.join(right_df.hint("merge"), [*keys, "_slice"], how).drop("_slice")


def bucket_hot_keys(
    df: DataFrame, key: str, hash_col: str, rows_per_slice: int = ROWS_PER_BUCKET
) -> Column:
    """Return a salt column: the hash of ``hash_col`` for hot keys and 0 for all other keys.

    Counting rows per key triggers a Spark job. As in ``join_salted``, only the largest keys are salted.
    """
    hot_keys_df = (
        df.groupBy(key)
        .count()
        .where(F.col("count") > rows_per_slice)
        .orderBy(F.desc("count"), key)
    )
    return F.when(
        F.col(key).isin([row[key] for row in hot_keys_df.take(MAX_HOT_KEYS)]),
        F.hash(hash_col),
    ).otherwise(0)


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)

"""Strategies for merging a batch into stored rows. A null key in a stored row never matches a batch row."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.errors import KeyViolation
from shelfrank.functions.nulls import all_not_null
from shelfrank.operators.lists import collect_distinct_dates
from shelfrank.operators.skew import join_lookup
from shelfrank.schemas import LIST_KEY, RECOMMENDATIONS_SCHEMA

ENTRY_KEY = (*LIST_KEY, "product_id")


def anti_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``other_df``."""
    return join_lookup(df, other_df.select(*keys).distinct(), keys, "left_anti").select(
        df.columns
    )


def filter_to_batch_dates(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Filter stored rows to the dates in the batch, pruning partitions if the store is partitioned by date."""
    return stored.where(
        F.array_contains(collect_distinct_dates(batch).scalar(), F.col("date"))
    )


def find_new_rows(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Return batch rows whose product is not yet in the corresponding stored list, ignoring the ranking."""
    return anti_join(batch, filter_to_batch_dates(stored, batch), ENTRY_KEY)


def upsert(stored: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert the batch, replacing all stored rows with a matching key."""
    return anti_join(stored, batch, keys).unionByName(batch)


def latest_per_key(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert without skew handling, for keys that are unique on both sides."""
    return stored.join(batch, list(keys), "left_anti").unionByName(batch)


def add_up(
    stored: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    deal: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Sum every non-key column per key across both inputs. ``deal`` can repartition the union by key first."""
    sums = [F.sum(name).alias(name) for name in stored.columns if name not in keys]
    return deal(stored.unionByName(batch)).groupBy(*keys).agg(*sums)


def check_primary_key(
    batch: DataFrame, keys: Sequence[str], stored: DataFrame | None = None
) -> None:
    """Raise ``KeyViolation`` if a batch key is null, duplicated or already present in ``stored``."""
    keys_df = batch.select(*keys, F.lit(True).alias("offered"))
    if stored is not None:
        keys_df = keys_df.unionByName(
            stored.select(*keys, F.lit(False).alias("offered"))
        )
    violation_kind = (
        F.when(~all_not_null(keys), "null")
        .when(F.col("offered") > 1, "repeated")
        .when(F.col("occurrences") > 1, "stored")
    )
    violation = (
        keys_df.groupBy(*keys)
        .agg(F.count_if("offered").alias("offered"), F.count("*").alias("occurrences"))
        .where((F.col("offered") > 0) & violation_kind.isNotNull())
        .select(violation_kind.alias("kind"), F.struct(*keys).alias("key"))
        .orderBy("kind", "key")
        .first()
    )
    if violation is not None:
        raise KeyViolation(violation.kind, violation.key.asDict())


def preview_replacement(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Preview the ``effect`` on each list of overwriting the batch's dates: new, lost, same or changed."""
    replaced_df = filter_to_batch_dates(stored, batch)
    combined_df = replaced_df.withColumn("staged", F.lit(False)).unionByName(
        batch.withColumn("staged", F.lit(True))
    )
    effect = (
        F.when(F.col("stored_rows") == 0, "new")
        .when(F.col("staged_rows") == 0, "lost")
        .when(F.col("kept_rows") == F.greatest("stored_rows", "staged_rows"), "same")
        .otherwise("changed")
    )
    return (
        combined_df.groupBy(RECOMMENDATIONS_SCHEMA.names)
        .agg(
            F.count_if(~F.col("staged")).alias("before"),
            F.count_if("staged").alias("after"),
        )
        .groupBy(*LIST_KEY)
        .agg(
            F.sum("before").alias("stored_rows"),
            F.sum("after").alias("staged_rows"),
            F.sum(F.least("before", "after")).alias("kept_rows"),
        )
        .withColumn("effect", effect)
    )

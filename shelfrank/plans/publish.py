"""Write batches of recommendation lists to the store. Each batch is committed atomically."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from shelfrank.operators import merges
from shelfrank.operators.lists import entries
from shelfrank.schemas import LIST_KEY, RECOMMENDATIONS_SCHEMA, conform_to_schema
from shelfrank.sources.table import DataFrameCallback, Table, Version


def publish(store: Table, batch: DataFrame, based_on: Version | None = None) -> None:
    """Overwrite every date partition present in the batch, for all advertisers and both models.

    Columns are resolved by name and duplicate rows are preserved. The store is created if it does not exist, other
    partitions are not rewritten, and an empty batch is a no-op. If ``based_on`` is given, raises
    ``ConcurrentUpdate`` when another job has published one of these dates since that version.
    """
    store.replace(batch, based_on=based_on)


def publish_concurrently(
    store: Table,
    batches: Sequence[DataFrame],
    max_workers: int = 4,
    before_commit: DataFrameCallback | None = None,
) -> None:
    """Publish several batches concurrently, as overlapping catch-up runs do.

    Each date partition is replaced atomically. If two batches contain the same date, the last commit wins.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        # Wrap each call separately so every thread gets its own copy of the caller's job group and scheduler pool.
        futures = [
            pool.submit(
                inheritable_thread_target(store.spark)(store.replace),
                batch,
                before_commit=before_commit,
            )
            for batch in batches
        ]
    for future in futures:
        future.result()


def insert_new(store: Table, batch: DataFrame) -> None:
    """Append the batch rows whose product is not yet in the corresponding list. Existing files are not rewritten."""
    batch = conform_to_schema(batch, RECOMMENDATIONS_SCHEMA)
    version = store.version()
    stored = store.read(store.partitions_of(batch), version)
    store.append(merges.find_new_rows(stored, batch), based_on=version)


def upsert_lists(store: Table, batch: DataFrame) -> None:
    """Upsert only the lists present in the batch, so a partial rerun leaves other advertisers unchanged.

    Products are deduplicated within each list of the batch, keeping the smallest ranking.
    """
    store.merge(
        conform_to_schema(batch, RECOMMENDATIONS_SCHEMA),
        lambda stored, updates: merges.upsert(stored, entries(updates), LIST_KEY),
    )

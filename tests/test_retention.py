"""Tests for storage cleanup, small-file compaction, and publish rollback."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfrank.errors import ConcurrentUpdate, ShelfrankError
from shelfrank.plans import daily
from shelfrank.plans.publish import publish
from shelfrank.plans.retention import compact_small_files, purge
from shelfrank.schemas import PRODUCT_VIEWS_SCHEMA, RECOMMENDATIONS_SCHEMA
from shelfrank.sources import table as tables
from shelfrank.sources.store import open_staging, open_store
from shelfrank.sources.table import Table
from tests.support import assert_rows, make_df, may, collect_sorted_rows


def count_rows_on_disk(table):
    return sum(
        pq.read_metadata(file).num_rows
        for file in Path(table.path, "data").rglob("*.parquet")
    )


def make_recommendation_row(day, product_id):
    return may(day), "A", product_id, 1, "top_ctr"


@pytest.fixture
def store(spark, tmp_path):
    return open_store(spark, str(tmp_path / "store"))


@pytest.fixture
def archive(spark, tmp_path):
    return open_store(spark, str(tmp_path / "archive"))


@pytest.fixture
def log(spark, tmp_path):
    return Table(spark, str(tmp_path / "log"), PRODUCT_VIEWS_SCHEMA)


def test_purge_deletes_files_after_grace_period(awkward, store, archive):
    store.overwrite(awkward["recommendations"])
    snapshot_df = store.read()
    purge(store, archive, awkward["advertiser_ids"], grace=timedelta(hours=1))
    assert (
        snapshot_df.count() == awkward["recommendations"].count() > store.read().count()
    )
    purge(store, archive, awkward["advertiser_ids"])
    assert count_rows_on_disk(store) == store.read().count()


def test_unused_folders_from_previous_run_are_listed_but_not_deleted(
    awkward, store, archive, monkeypatch
):
    store.overwrite(awkward["recommendations"])
    previous_folder_count = len(store.version().folders)
    monkeypatch.setattr(tables, "_own_folders", {})
    purge(store, archive, awkward["advertiser_ids"])
    assert len(store.unused_folders()) == previous_folder_count


def test_staging_retains_only_latest_batch(awkward, store):
    for day in (29, 30, 31):
        daily.run_daily(awkward, store.path, may(day))
    latest_rows = collect_sorted_rows(store.read([may(31)]))
    assert_rows(open_staging(store).read(), latest_rows)
    assert count_rows_on_disk(open_staging(store)) == len(latest_rows) > 0


def test_catch_up_does_not_republish_purged_rows(awkward, store, archive):
    archive_counts = []
    for _ in range(2):
        daily.catch_up(awkward, store.path, may(20), may(31))
        purge(store, archive, awkward["advertiser_ids"])
        archive_counts.append(archive.read().count())
    assert archive_counts[0] == archive_counts[1] > 0


def test_rollback_reverts_one_publish_and_preserves_later_ones(spark, store):
    for batch in (
        [make_recommendation_row(1, "old"), make_recommendation_row(1, "old")],
        [make_recommendation_row(1, "bad"), make_recommendation_row(2, "bad")],
        [make_recommendation_row(3, "good")],
    ):
        publish(store, make_df(spark, RECOMMENDATIONS_SCHEMA, batch))
    for _ in range(2):
        store.revert(2)
        store.expire()
        assert_rows(
            store.read(),
            [
                make_recommendation_row(1, "old"),
                make_recommendation_row(1, "old"),
                make_recommendation_row(3, "good"),
            ],
        )


def test_rollback_fails_after_conflicting_write_or_expiry(spark, store):
    for product_id in ("first", "second", "third"):
        publish(
            store,
            make_df(
                spark, RECOMMENDATIONS_SCHEMA, [make_recommendation_row(1, product_id)]
            ),
        )
    with pytest.raises(ConcurrentUpdate):
        store.revert(2)
    store.expire()
    with pytest.raises(ShelfrankError, match="expired"):
        store.revert(3)
    assert_rows(store.read(), [make_recommendation_row(1, "third")])


def test_compaction_is_idempotent_and_rewrites_only_fragmented_partitions(spark, log):
    fragmented_rows = [("A", "p1", may(1)), ("A", "p1", None)]
    single_file_row = ("A", "p1", may(2))
    for rows in ([*fragmented_rows, single_file_row], fragmented_rows):
        log.append(make_df(spark, PRODUCT_VIEWS_SCHEMA, rows))
    original_folders = log.version().folders_of([may(2)])
    compact_small_files(log)
    compacted_version = log.version()
    compact_small_files(log)
    assert (
        log.version() == compacted_version
        and compacted_version.folders_of([may(2)]) == original_folders
    )
    assert [len(sizes) for sizes in log.file_sizes(compacted_version).values()] == [
        1,
        1,
        1,
    ]
    assert_rows(log.read(), [*fragmented_rows, *fragmented_rows, single_file_row])
    assert count_rows_on_disk(log) == 5


def test_large_partition_is_compacted_into_multiple_files_of_target_size(spark, log):
    for start in range(0, 6000, 500):
        product_col = F.sha2(F.col("id").cast("string"), 256).alias("product_id")
        columns = [
            F.lit("A").alias("advertiser_id"),
            product_col,
            F.lit(may(1)).alias("date"),
        ]
        log.append(spark.range(start, start + 500).select(columns))
    compact_small_files(log, file_bytes=160_000)
    (sizes,) = log.file_sizes(log.version()).values()
    assert len(sizes) == 3 and 100_000 < min(sizes) <= max(sizes) < 160_000
    assert log.read().distinct().count() == 6000


def test_append_during_compaction_is_not_lost_or_duplicated(spark, log, monkeypatch):
    view_df = make_df(spark, PRODUCT_VIEWS_SCHEMA, [("A", "p1", may(1))])
    original_read = log.read
    log.append(view_df)
    log.append(view_df)

    def append_and_read(*args):
        monkeypatch.undo()
        log.append(view_df)
        return original_read(*args)

    monkeypatch.setattr(log, "read", append_and_read)
    compact_small_files(log)
    assert log.read().count() == 3 and len(log.read().inputFiles()) == 1

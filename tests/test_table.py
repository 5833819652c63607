"""Tests that table commits are atomic, applied exactly once, and isolated from concurrent readers and writers."""

import random
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pytest

from shelfrank.errors import ConcurrentUpdate, ShelfrankError
from shelfrank.plans.retention import compact_small_files
from shelfrank.schemas import BEST_PICKS_SCHEMA, DATE, TEXT, build_schema
from shelfrank.sources.files import Folder
from shelfrank.sources.table import Table
from tests.support import Stop, assert_rows, fail_on_evaluation, make_df, may, stop

SCHEMA = build_schema(date=DATE, product_id=TEXT)
STORED_ROWS = [(may(1), "a"), (may(1), "a"), (may(2), "b"), (None, "c")]


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, SCHEMA, values)


@pytest.fixture
def table(spark, tmp_path, rows):
    populated_table = Table(spark, str(tmp_path / "my table"), SCHEMA)
    populated_table.append(rows(*STORED_ROWS))
    return populated_table


def test_missing_table_reads_as_empty_with_schema(spark, tmp_path):
    missing_table = Table(spark, str(tmp_path), SCHEMA)
    assert missing_table.read().schema == SCHEMA and missing_table.read().isEmpty()
    assert Table.find(spark, str(tmp_path)) is None


def test_existing_table_is_preserved_by_create_and_returned_by_find(spark, table):
    assert_rows(table.create().read(), STORED_ROWS)
    assert_rows(Table.find(spark, table.path).read([None]), [(None, "c")])


def test_read_rejects_schema_mismatch(spark, table):
    with pytest.raises(ShelfrankError, match="holds"):
        Table(spark, table.path, BEST_PICKS_SCHEMA).read()


def test_replace_preserves_other_partitions_and_existing_snapshots(table, rows):
    snapshot_df = table.read()
    original_files = table.read([None]).inputFiles()
    table.replace(rows((may(1), "new")), [may(2)])
    assert_rows(table.read(), [(may(1), "new"), (None, "c")])
    assert table.version().dates() == [may(1)]
    assert table.read([None]).inputFiles() == original_files
    assert_rows(snapshot_df, STORED_ROWS)


def test_failed_write_leaves_table_unchanged(table, rows):
    with pytest.raises(Exception, match="lost on the way"):
        table.replace(fail_on_evaluation(rows((may(1), "new"))))
    assert_rows(table.read(), STORED_ROWS)


def test_failure_between_write_and_commit_leaves_table_unchanged(
    table, rows, monkeypatch
):
    monkeypatch.setattr(Folder, "create_once", stop)
    with pytest.raises(Stop):
        table.replace(rows((may(1), "new"), (may(2), "new")))
    assert_rows(table.read(), STORED_ROWS)
    assert len(table.unused_folders()) == 2


def test_append_with_batch_id_is_idempotent(table, rows):
    for batch_id in (0, 0, 1, 0):
        table.append(rows((may(3), str(batch_id))), {"batch": batch_id})
    assert_rows(table.read([may(3)]), [(may(3), "0"), (may(3), "1")])


@pytest.mark.parametrize("partition_by", ["date", None])
def test_merging_empty_batch_preserves_existing_rows(
    spark, tmp_path, rows, partition_by
):
    table = Table(spark, str(tmp_path), SCHEMA, partition_by)
    for batch_id, batch in enumerate([STORED_ROWS, []]):
        table.merge(
            rows(*batch),
            lambda existing_df, new_df: existing_df.unionByName(new_df),
            {"batch": batch_id},
        )
    assert_rows(table.read(), STORED_ROWS)
    assert table.version().marks == {"batch": 1}


def test_write_from_stale_version_fails_only_on_partition_conflict(table, rows):
    stale_version = table.version()
    table.replace(rows((may(1), "first")))
    table.replace(rows((may(2), "elsewhere")), based_on=stale_version)
    with pytest.raises(ConcurrentUpdate):
        table.replace(rows((may(1), "second")), based_on=stale_version)
    assert_rows(table.read(), [(may(1), "first"), (may(2), "elsewhere"), (None, "c")])


def test_concurrent_appends_are_all_committed(spark, table, rows):
    new_rows = [(may(1 + i % 3), str(i)) for i in range(12)]
    with ThreadPoolExecutor(12) as pool:
        list(
            pool.map(
                lambda row: Table(spark, table.path, SCHEMA).append(rows(row)), new_rows
            )
        )
    assert table.version().number == 13
    assert_rows(table.read(), STORED_ROWS + new_rows)


@pytest.mark.parametrize("scheme", ["file", "viewfs"])
def test_create_once_succeeds_for_exactly_one_concurrent_writer(
    spark, tmp_path, scheme
):
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.race.link./shared", tmp_path.as_uri()
    )
    folder = Folder(
        spark, {"file": tmp_path.as_uri(), "viewfs": "viewfs://race/shared"}[scheme]
    )
    with ThreadPoolExecutor(16) as pool:
        results = list(
            pool.map(
                lambda writer_id: folder.create_once("claim", str(writer_id)), range(16)
            )
        )
    assert results.count(True) == 1
    assert folder.read_text("claim") == str(results.index(True))
    assert {path.name for path in tmp_path.iterdir()} - {".claim.crc"} == {"claim"}


def test_compaction_preserves_rows_and_retains_files_during_grace_period(table, rows):
    table.append(rows((may(1), "more")))
    compact_small_files(table, grace=timedelta(hours=1))
    assert_rows(table.read(), [*STORED_ROWS, (may(1), "more")])
    assert all(
        len(partition_folders) == 1
        for partition_folders in table.version().folders.values()
    )
    assert [Path(folder).exists() for folder in table.unused_folders()] == [True, True]


def test_random_operations_match_in_memory_model(table, rows):
    rng, expected = random.Random(0), list(STORED_ROWS)
    for step in range(25):
        batch = [
            (rng.choice([may(1), may(2), may(3), None]), str(step))
            for _ in range(rng.randint(0, 3))
        ]
        operation = rng.choice(
            ["append", "append", "replace", "replace", "merge", "compact", "overwrite"]
        )
        if operation == "compact":
            compact_small_files(table, grace=timedelta(hours=1))
        elif operation == "merge":
            table.merge(
                rows(*batch),
                lambda existing_df, new_df: existing_df.unionByName(new_df),
            )
            expected += batch
        else:
            getattr(table, operation)(rows(*batch))
            other_partition_rows = [
                row for row in expected if row[0] not in dict(batch)
            ]
            expected = {
                "append": expected,
                "replace": other_partition_rows,
                "overwrite": [],
            }[operation] + batch
        assert_rows(table.read(), expected)

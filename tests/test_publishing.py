"""Tests for publishing, merges, primary key enforcement on append, and retention."""

import pytest

from shelfrank.errors import KeyViolation, ShelfrankError
from shelfrank.operators.audits import (
    repair_lists,
    repair_report,
    audit_store_integrity,
)
from shelfrank.plans.best_picks import append_unique, open_picks
from shelfrank.plans.publish import (
    insert_new,
    publish,
    publish_concurrently,
    upsert_lists,
)
from shelfrank.plans.retention import purge
from shelfrank.schemas import (
    ADVERTISER_KEY,
    ADVERTISER_IDS_SCHEMA,
    BEST_PICKS_SCHEMA,
    RECOMMENDATIONS_SCHEMA,
)
from shelfrank.sources.files import SINGLE_WRITER_CONF, Folder
from shelfrank.sources.store import open_store
from tests.support import (
    Stop,
    assert_rows,
    fail_on_evaluation,
    make_df,
    june,
    may,
    sort_rows,
    collect_sorted_rows,
    settings,
    stop,
)

CURRENT_ROWS = [
    (may(31), "A", "p1", 1, "top_products"),
    (may(31), "A", "p1", 1, "top_ctr"),
]
RECENT_ROWS = [
    (may(30), "B", "p7", 1, "top_products"),
    (may(24), "A", "p2", 1, "top_ctr"),
]
OLD_ROWS = [
    (may(23), "A", "p3", 1, "top_ctr"),
    (may(23), "A", "p3", 1, "top_ctr"),
    (None, "A", None, None, None),
]
STORED_ROWS = CURRENT_ROWS + RECENT_ROWS + OLD_ROWS


@pytest.fixture
def batch(spark):
    return lambda *rows: make_df(spark, RECOMMENDATIONS_SCHEMA, rows)


@pytest.fixture
def store(spark, tmp_path, batch):
    table = open_store(spark, str(tmp_path / "store"))
    table.overwrite(batch(*STORED_ROWS))
    return table


@pytest.fixture
def archive(spark, tmp_path):
    return open_store(spark, str(tmp_path / "archive"))


def test_publish_overwrites_date_partition_and_is_idempotent(store, batch):
    row = (may(31), "B", "p7", 1, "top_ctr")
    for _ in range(2):
        publish(store, batch(row, row))
        assert_rows(store.read(), [row, row, *RECENT_ROWS, *OLD_ROWS])


def test_batch_columns_are_resolved_by_name(store, batch):
    row = (june(1), "A", "p1", 1, "top_ctr")
    reordered = batch(row).selectExpr(
        "model", "0.5 AS ctr", "string(ranking)", "product_id", "advertiser_id", "date"
    )
    publish(store, reordered)
    assert_rows(store.read(), [row, *STORED_ROWS])


@pytest.mark.parametrize("plan", [publish, insert_new, upsert_lists])
def test_empty_or_failing_batch_leaves_store_unchanged(store, batch, plan):
    plan(store, batch())
    with pytest.raises(Exception, match="lost on the way"):
        plan(store, fail_on_evaluation(batch(*CURRENT_ROWS)))
    assert_rows(store.read(), STORED_ROWS)


def test_insert_only_merge_ignores_rankings_and_keeps_existing_files(store, batch):
    new_row = (may(31), "A", "p9", 1, "top_ctr")
    existing_files = set(store.read().inputFiles())
    for _ in range(2):
        insert_new(store, batch((may(31), "A", "p1", 5, "top_ctr"), new_row, new_row))
        assert_rows(store.read(), [new_row, new_row, *STORED_ROWS])
    assert existing_files < set(store.read().inputFiles())


def test_upsert_replaces_only_staged_lists(store, batch):
    for _ in range(2):
        upsert_lists(
            store,
            batch(
                (may(31), "A", "p9", 4, "top_ctr"), (may(31), "A", "p9", 2, "top_ctr")
            ),
        )
        assert_rows(
            store.read(),
            [
                CURRENT_ROWS[0],
                (may(31), "A", "p9", 2, "top_ctr"),
                *RECENT_ROWS,
                *OLD_ROWS,
            ],
        )


def test_upserting_repaired_lists_leaves_only_unrepairable_violations(store, batch):
    entries = [("p5", 9), ("p5", 2), ("p4", 7), (None, 1)]
    publish(
        store,
        batch(
            *[
                (june(1), "A", product, ranking, "top_ctr")
                for product, ranking in entries
            ]
        ),
    )
    upsert_lists(store, repair_lists(store.read()))
    assert_rows(
        store.read([june(1)]).select("product_id", "ranking"), [("p5", 1), ("p4", 2)]
    )
    assert_rows(
        audit_store_integrity(store.read()), [(None, "A", None, 1, "null_value")]
    )


def test_concurrent_publishes_to_same_partitions_are_atomic(store, batch):
    dates = [may(30), may(31)]
    runs = [
        [(day, name, f"p{rank}", rank, "top_ctr") for day in dates for rank in (1, 2)]
        for name in "WXYZ"
    ]
    publish_concurrently(store, [batch(*rows) for rows in runs])
    assert collect_sorted_rows(store.read(dates)) in [sort_rows(rows) for rows in runs]


def test_read_between_interleaved_commits_sees_consistent_snapshot(spark, store, batch):
    first, second, uncommitted = [(may(31), name, "p1", 1, "top_ctr") for name in "XYZ"]
    other_date_row = (june(1), "Y", "p1", 1, "top_ctr")
    batches = [batch(first), batch(second, other_date_row), batch(uncommitted)]
    commit_first, commit_second, _ = [
        open_store(spark, store.path).prepare(df) for df in batches
    ]
    assert_rows(store.read(), STORED_ROWS)
    commit_second()
    snapshot = store.read()
    commit_first()
    assert_rows(snapshot, [second, other_date_row, *RECENT_ROWS, *OLD_ROWS])
    assert_rows(store.read(), [first, other_date_row, *RECENT_ROWS, *OLD_ROWS])


def test_object_store_requires_single_writer_conf(spark, store, batch, monkeypatch):
    monkeypatch.setattr(Folder, "scheme", lambda folder: "s3a")
    with pytest.raises(ShelfrankError, match=SINGLE_WRITER_CONF):
        publish(store, batch(CURRENT_ROWS[0]))
    with settings(spark, {SINGLE_WRITER_CONF: "true"}):
        publish(store, batch(CURRENT_ROWS[0]))
    assert_rows(store.read([may(31)]), [CURRENT_ROWS[0]])


def test_repair_report_gives_repair_or_reason_for_each_invalid_list(batch):
    day = may(31)
    stored = batch(
        (day, "A", "p1", 5, "top_ctr"),
        (day, "A", "p2", 1, "top_CTR"),
        (day, "A", "p3", 2, "top_product"),
        (day, "A", "p4", 1, "best"),
        (day, "B", None, 1, "top_ctr"),
        (day, None, "p5", 1, "top_ctr"),
        (day, "sound", "p6", 1, "top_ctr"),
    )
    expected = [
        (day, "A", "p1", 1, "top_ctr", "top_ctr", "repaired"),
        (day, "A", None, None, "top_CTR", "top_CTR", "label_taken"),
        (day, "A", "p3", 1, "top_products", "top_product", "relabelled"),
        (day, "A", None, None, "best", "best", "unknown_model"),
        (day, "B", None, None, "top_ctr", "top_ctr", "no_usable_row"),
        (day, None, None, None, "top_ctr", "top_ctr", "no_key"),
    ]
    assert_rows(repair_report(stored), expected)


@pytest.mark.parametrize(
    ("kind", "keys"),
    [("null", ["B", None]), ("repeated", ["B", "B"]), ("stored", ["B", "A"])],
)
def test_primary_key_violation_rejects_entire_batch(spark, tmp_path, kind, keys):
    stored = [("A", None, "top_CTR")]
    append_unique(
        open_picks(spark, str(tmp_path)),
        make_df(spark, BEST_PICKS_SCHEMA, stored),
        ADVERTISER_KEY,
    )
    target = open_picks(spark, str(tmp_path))
    with pytest.raises(KeyViolation, match=kind):
        append_unique(
            target,
            make_df(
                spark, BEST_PICKS_SCHEMA, [(key, "p1", "top_product") for key in keys]
            ),
            ADVERTISER_KEY,
        )
    assert_rows(target.read(), stored)


@pytest.mark.parametrize(
    ("table", "step"),
    [("archive", "append"), ("store", "detach"), ("store", "replace")],
)
def test_purge_recovers_from_failure_at_each_step(
    spark, store, archive, batch, monkeypatch, table, step
):
    advertisers = make_df(spark, ADVERTISER_IDS_SCHEMA, [("A",), ("A",)])
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr({"store": store, "archive": archive}[table], step, stop)
        purge(store, archive, advertisers)
    late_arriving_row = (may(23), "A", "p4", 2, "top_ctr")
    insert_new(store, batch(late_arriving_row))
    for _ in range(2):
        purge(store, archive, advertisers)
        assert_rows(store.read(), [*CURRENT_ROWS, RECENT_ROWS[1]])
        assert_rows(archive.read(), [*OLD_ROWS, late_arriving_row])
    assert store.version().dates() == [may(24), may(31)]

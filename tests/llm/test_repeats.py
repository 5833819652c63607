"""Tests for exact substring deduplication against a brute-force sliding window search."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfrank.llm import queries
from shelfrank.llm.repeats import remove_repeats
from shelfrank.llm.suffixes import group_equal_windows
from tests.llm.samples import (
    assert_columns_preserved,
    generate_edge_case_rows,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import NO_COALESCING, assert_rows, get_executed_plan, settings


def brute_force_remove_repeats(rows, min_bytes):
    """Yield each row's ID, byte length, removed spans and remaining bytes."""
    rows, min_id_by_window = [
        (doc_id, (text or "").encode()) for doc_id, text in rows
    ], {}
    for doc_id, data in sorted(row for row in rows if row[0] is not None):
        for start in range(len(data) - min_bytes + 1):
            min_id_by_window.setdefault(data[start : start + min_bytes], doc_id)
    for doc_id, data in rows:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if (
                doc_id is not None
                and min_id_by_window[data[start : start + min_bytes]] < doc_id
            ):
                removal_mask[start : start + min_bytes] = b"x" * min_bytes
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        yield doc_id, len(data), spans, b"".join(
            data[m.start() : m.end()] for m in re.finditer(b"\0+", removal_mask)
        )


def assert_matches_brute_force(result, rows, min_bytes):
    actual = [
        (r.doc_id, r.n_bytes, list(map(tuple, r.removed_spans)), bytes(r.kept_bytes))
        for r in result.collect()
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force_remove_repeats(rows, min_bytes), key=repr
    )


@pytest.mark.parametrize("depth", [4, 7, 13])
def test_radix_sort_groups_equal_windows_in_lexicographic_order(depth):
    data = bytes(random.Random(depth).choices([0, 255], k=3000))
    groups = defaultdict(set)
    for start in range(len(data) - depth + 1):
        groups[data[start : start + depth]].add(start)
    actual = group_equal_windows(
        np.frombuffer(data, np.uint8), np.arange(len(data) - depth + 1), depth
    )
    assert list(map(set, actual.to_lists().to_pylist())) == [
        groups[w] for w in sorted(groups) if len(groups[w]) > 1
    ]


@pytest.mark.parametrize(
    "options",
    [
        {"min_bytes": 50},
        {"min_bytes": 50, "hot_runs": 3},
        {"min_bytes": 9, "hot_runs": 40, "fan_out": 4},
    ],
    ids=["plain", "hot anchors", "relayed"],
)
def test_texts_with_shared_fragments_match_brute_force(spark, options):
    rng = random.Random(0)
    fragments = [generate_prose(rng.randint(2, 20), seed) for seed in range(25)] + [
        "ab" * 90,
        "é" * 70,
        "\0" * 60,
        "中",
        " ",
    ]
    rows = [
        (rng.randrange(150), "".join(rng.choices(fragments, k=rng.randrange(8))))
        for _ in range(300)
    ]
    assert_matches_brute_force(
        remove_repeats(documents(spark, rows), **options), rows, options["min_bytes"]
    )


def test_edge_case_rows_match_brute_force(spark):
    rows = generate_edge_case_rows()
    rows += [
        (None, rows[3][1]),
        (70, "a" * 49),
        (71, "a" * 50),
        (72, rows[-1][1][-300:]),
    ]
    result = remove_repeats(with_conflicting_columns(documents(spark, rows)))
    assert_matches_brute_force(result, rows, 50)
    assert_columns_preserved(result, ["n_bytes", "n_removed", "kept_bytes"])


def test_duplicate_rows_exceeding_block_size_span_multiple_partitions(spark):
    rows = [(1, generate_prose(30))] + [(2, generate_prose(60))] * 200
    with settings(spark, NO_COALESCING):
        result = remove_repeats(documents(spark, rows), block_bytes=5000).withColumn(
            "task", F.spark_partition_id()
        )
        assert_matches_brute_force(result, rows, 50)
        assert len({row.task for row in result.collect()}) > 3


def test_preserves_extra_columns_of_any_type(spark):
    extra_exprs = [
        "timestamp'2024-03-10 12:00'",
        "map('k', array(1, null))",
        "1.50",
        "named_struct('a', x'ff')",
        "null",
    ]
    docs = documents(spark, [(1, "a")]).selectExpr(
        "*", *(f"{expr} AS c{n}" for n, expr in enumerate(extra_exprs))
    )
    assert remove_repeats(docs).select(docs.columns).collect() == docs.collect()


def test_removes_whole_characters_and_preserves_null_text(spark):
    passage = generate_prose(20)
    result = remove_repeats(
        documents(spark, [(1, f"ĩ{passage}é"), (2, f"<é{passage}è>"), (3, None)])
    )
    expected = [(1, f"ĩ{passage}é", 0), (2, "<>", len(passage) + 2), (3, None, 0)]
    assert_rows(result.select("doc_id", "text", "n_removed"), expected)


def test_corpus_is_scanned_once_and_matches_brute_force(
    spark, corpus_dir, corpus_texts
):
    result = queries.repeated_bytes(spark, corpus_dir)
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in brute_force_remove_repeats(
            corpus_texts.items(), 50
        )
    ]
    assert_rows(result, expected)
    assert get_executed_plan(result).split("Initial Plan")[0].count("FileScan") == 1

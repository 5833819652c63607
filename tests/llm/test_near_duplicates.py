"""Tests for the Jaccard join and connected components against a brute-force pairwise comparison."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from shelfrank.llm import jaccard, queries, queries_sql
from shelfrank.llm.components import connected_components
from shelfrank.llm.jaccard import JaccardSettings, drop_near_duplicates, jaccard_join
from shelfrank.llm.minhash import BayesianPruner, shingle_sets, signatures
from tests.llm.samples import (
    assert_columns_preserved,
    generate_edge_case_rows,
    find_connected_components,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import (
    NO_BROADCAST,
    assert_matches_sql,
    assert_rows,
    make_df,
    get_executed_plan,
    settings,
)


def brute_force_near_duplicates(rows):
    tokenized_texts = [(text or "").lower().split() for _, text in rows]
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in tokenized_texts
    ]

    def is_similar(a, b):
        overlap = len(shingles[a] & shingles[b])
        return overlap and 5 * overlap >= 4 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        )

    return find_connected_components([doc_id for doc_id, _ in rows], is_similar)


def count_shuffles_above_source(df, column):
    """Count the shuffles above the first scan in the plan, asserting that this scan reads ``column``."""
    above_source, source = re.split(r"\w*Scan", get_executed_plan(df))[:2]
    assert column in source
    return above_source.count("Exchange")


def make_numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs():
    def compute_retention_rate(shift):
        texts = [
            make_numbered_words(1000 * pair + offset, 1000 * pair + offset + 94)
            for pair in range(300)
            for offset in (0, shift)
        ]
        minhashes = signatures(shingle_sets(pa.array(texts), 5), 160)
        left_indices = np.arange(0, 600, 2)
        return (
            len(
                BayesianPruner(0.8, 1e-5, 160).survivors(
                    minhashes, left_indices, left_indices + 1
                )[0]
            )
            / 300
        )

    assert compute_retention_rate(10) == 1
    assert compute_retention_rate(30) < 0.02


def test_sliced_groups_chains_and_duplicates_match_brute_force(spark):
    rng = random.Random(0)
    words = generate_prose(120).split()
    variants = [
        " ".join(word if rng.random() > 0.012 else "x" for word in words)
        for _ in range(150)
    ]
    chain = [make_numbered_words(offset, offset + 94) for offset in range(0, 300, 10)]
    texts = [
        *variants,
        *chain,
        make_numbered_words(301, 395),
        *["Too  short"] * 40,
        "too SHORT",
        "too short indeed",
    ]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    with settings(spark, NO_BROADCAST):
        assert_rows(
            jaccard_join(documents(spark, rows), JaccardSettings(slice_documents=16)),
            brute_force_near_duplicates(rows),
        )


def test_clique_and_long_chain_need_few_comparisons(spark, monkeypatch):
    clique = [f"{generate_prose(200)} end{number}" for number in range(600)]
    chain = [make_numbered_words(offset, offset + 94) for offset in range(0, 6000, 10)]
    rows = list(enumerate(clique + chain))
    replicated_counts = []
    original_map_groups = jaccard.map_groups

    def map_groups_spy(tiles, *args):
        replicated_counts.append(tiles.count())
        return original_map_groups(tiles, *args)

    monkeypatch.setattr(jaccard, "map_groups", map_groups_spy)
    result = jaccard_join(documents(spark, rows), JaccardSettings(slice_documents=10))
    assert_rows(
        result,
        [
            (n, 0, 599) if n < 600 else (n, 600, 1 + (600 < n < 1199))
            for n in range(1200)
        ],
    )
    # Pairing all 60 slices of either group would replicate 36,000 texts. Each chain text shares buckets with about six others.
    assert replicated_counts[0] < 20_000 and replicated_counts[1] < 600 * 8


def test_edge_case_rows_match_brute_force(spark):
    rows = generate_edge_case_rows()
    rows += [(90, rows[-1][1] + " and more"), (91, generate_prose(12, 3))]
    assert_rows(
        jaccard_join(with_conflicting_columns(documents(spark, rows))),
        brute_force_near_duplicates(rows),
    )


def test_deduplication_keeps_one_row_per_component(spark):
    text = generate_prose(100)
    expected = [
        (1, text),
        (1, generate_prose(100, 1)),
        (4, None),
        (5, None),
        (None, generate_prose(100, 2)),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(
            documents(spark, [*expected, (1, text), (2, text + " more"), (None, text)])
        )
    )
    with settings(spark, NO_BROADCAST):
        assert (
            count_shuffles_above_source(
                deduplicated_df.select("doc_id", "text"), "text"
            )
            == 1
        )
    assert_rows(deduplicated_df.select("doc_id", "text"), expected)
    assert_columns_preserved(deduplicated_df, [])


@pytest.mark.parametrize("edges_per_task", [70, 1000])
def test_connected_components_of_path_and_star_graphs(spark, edges_per_task):
    path = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((300, leaf) for leaf in range(200, 300)),
        (500, 500),
    ]
    expected = [
        *((node, 0) for node in path),
        *((node, 200) for node in range(200, 301)),
        (500, 500),
    ]
    assert_rows(
        connected_components(
            make_df(spark, "node long, root long", edges), edges_per_task
        ),
        expected,
    )


def test_corpus_classes_match_sql(spark, corpus_dir):
    result = queries.near_duplicate_classes(spark, corpus_dir)
    assert_matches_sql(result, queries_sql.NEAR_DUPLICATE_CLASSES, corpus_dir)

"""Vector search and deduplication match a brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from shelfrank.llm import embedding_dedup, queries, queries_sql
from shelfrank.llm.embedding_dedup import IndexSettings, link_near_duplicates
from shelfrank.llm.impact_search import Shard, build_index, quantise, search
from shelfrank.llm.quantisers import Quantiser
from tests.llm.samples import find_connected_components, with_conflicting_columns
from tests.support import assert_matches_sql, assert_rows, make_df

INVALID_VECTORS = [None, [1.0, None], [math.nan, 1.0], [1.0, -math.inf]]


def embeddings(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "vec_id long, embedding array<double>, label int", rows)
    )


def brute_force_top_k(rows, k):
    vectors = [
        (vec_id, [math.floor(64 * x) for x in vector]) for vec_id, vector, _ in rows
    ]
    for query_id, query in dict(sorted(vectors, reverse=True)).items():
        scores = sorted(
            (-math.sumprod(query[: len(v)], v[: len(query)]), i)
            for i, v in vectors
            if i != query_id
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        )


def brute_force_similarity_clusters(rows):
    def is_similar(i, j):
        (_, x, label), (_, y, other_label) = rows[i], rows[j]
        comparable = (
            label is not None
            and label == other_label
            and len(x) == len(y)
            and any(x)
            and any(y)
        )
        return (
            comparable
            and np.divide(x, math.hypot(*x)) @ np.divide(y, math.hypot(*y)) >= 0.98
        )

    return [
        (vec_id, degree, component_id, vec_id == component_id)
        for vec_id, component_id, degree in find_connected_components(
            [row[0] for row in rows], is_similar
        )
    ]


@pytest.mark.parametrize(
    ("k", "shard_postings"), [(3, 1 << 20), (20, 700), (500, 2000)]
)
def test_search_is_exact_with_ties_duplicates_and_edge_case_vectors(
    spark, k, shard_postings
):
    vectors = np.random.default_rng(0).normal(0, 0.3, (200, 8)).tolist()
    vectors += [vectors[0]] * 60 + [
        [0.0] * 8,
        [],
        [0.5],
        [1e7, -1e7, 0.02],
        [1e7, -1e7, 0.04],
        [0.1] * 11,
    ]
    rows = [
        (vec_id, vector, None)
        for vec_id, vector in [*enumerate(vectors), (1, vectors[1]), (2, vectors[3])]
    ]
    invalid_rows = [(900, vector, 0) for vector in [*INVALID_VECTORS, [1e300]]] + [
        (None, [1.0], 0)
    ]
    quantised_df = quantise(embeddings(spark, rows + invalid_rows))
    result = search(
        build_index(quantised_df, shard_postings), quantised_df, k, block_weights=1000
    )
    assert_rows(result, brute_force_top_k(rows, k))


def test_search_skips_low_impact_tiers_once_top_k_is_final(spark):
    vectors = np.random.default_rng(0).normal(0, 4, (2000, 8))
    index = build_index(
        quantise(
            embeddings(
                spark, [(i, vector, 0) for i, vector in enumerate(vectors.tolist())]
            )
        )
    )
    shard = Shard(index.segments.toArrow())
    weights = np.floor(64 * vectors).astype(int)
    hits = shard.best(np.array([-1]), weights[:1], 5)
    assert hits["score"].to_pylist() == sorted(weights @ weights[0], reverse=True)[:5]
    assert shard.tiers_skipped >= 3


def test_exhaustive_probing_matches_brute_force_on_edge_case_rows(spark):
    rng = np.random.default_rng(0)
    vectors = (
        np.repeat(rng.normal(size=(3, 16)), [90, 20, 10], 0)
        + rng.normal(0, 0.13, (120, 16))
    ).tolist()
    rows = [
        (vec_id, vector, int(vec_id % 7 == 0)) for vec_id, vector in enumerate(vectors)
    ]
    rows += [(200 + i, vectors[1], 0) for i in range(30)] + [
        rows[2],
        (None, vectors[3], 0),
    ]
    edge_cases = [[0.0] * 16, [], [1.0, 2.0], [1e200, 2e200], [1.0] * 40]
    rows += [(300 + i, vector, 0) for i, vector in enumerate(edge_cases * 2)] + [
        (400, [1.0], None),
        (401, [1.0], None),
    ]
    invalid_rows = [
        (500 + i, vector, 0) for i, vector in enumerate(INVALID_VECTORS * 2)
    ]
    index_settings = IndexSettings(
        training_vectors=50, list_size=30, probe_deviations=math.inf, slice_size=25
    )
    result = link_near_duplicates(
        embeddings(spark, rows + invalid_rows), settings=index_settings
    )
    assert_rows(
        result,
        brute_force_similarity_clusters(rows)
        + [(vec_id, 0, vec_id, True) for vec_id, *_ in invalid_rows],
    )


def test_adjacent_dense_clusters_and_border_points_match_brute_force(spark):
    rng = np.random.default_rng(1)
    base, orthogonal = np.linalg.qr(rng.normal(size=(16, 2)))[0].T
    centroids = np.repeat([base, 0.98 * base + 0.2 * orthogonal, base], 100, axis=0)
    vectors = (
        centroids
        + rng.normal(size=(300, 16)) * np.repeat([0.005, 0.005, 0.04], 100)[:, None]
    ).tolist()
    rows = [
        (vec_id, vector, int(vec_id % 5 == 0)) for vec_id, vector in enumerate(vectors)
    ]
    rows += [
        rows[1],
        (400, vectors[2], 0),
        (401, [*vectors[2], 0.0], 0),
        (402, [*vectors[2], 1.0], 0),
    ]
    index_settings = IndexSettings(
        list_size=30, probe_deviations=math.inf, slice_size=20
    )
    assert_rows(
        link_near_duplicates(embeddings(spark, rows), settings=index_settings),
        brute_force_similarity_clusters(rows),
    )


def test_large_dense_cluster_is_counted_without_pairwise_comparison(spark, monkeypatch):
    vectors = np.random.default_rng(0).normal(size=(6000, 64))
    vectors[:2000] = vectors[0] + 0.02 * vectors[:2000]
    tile_row_counts = []
    original_tiles = embedding_dedup._tiles

    def tiles_spy(*args):
        tile_row_counts.append(original_tiles(*args).count())
        return original_tiles(*args)

    monkeypatch.setattr(embedding_dedup, "_tiles", tiles_spy)
    df = embeddings(
        spark, [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    )
    result = link_near_duplicates(
        df,
        settings=IndexSettings(1000, list_size=8, probe_deviations=0.5, slice_size=20),
    )
    assert_rows(
        result,
        [(n, 1999, 0, n == 0) if n < 2000 else (n, 0, n, True) for n in range(6000)],
    )
    # Comparing the dense cluster's 100 slices pairwise would create 400,000 vector copies.
    assert tile_row_counts[0] < 50_000


def test_recall_near_similarity_threshold(spark):
    base, orthogonal = np.linalg.qr(
        np.random.default_rng(0).normal(size=(3000, 64, 2))
    )[0].transpose(2, 0, 1)
    cosines = np.where(np.arange(3000) < 2500, 0.9801, 0.9799)[:, None]
    vectors = np.vstack(
        [base, cosines * base + np.sqrt(1 - cosines**2) * orthogonal]
    ).tolist()
    df = embeddings(
        spark, [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors)]
    )
    duplicates = (
        link_near_duplicates(df, settings=IndexSettings(1000, list_size=16))
        .where("NOT kept")
        .collect()
    )
    assert all(row.vec_id - 3000 == row.component_id < 2500 for row in duplicates)
    assert len(duplicates) >= 0.99 * 2500


def test_vectors_probe_small_fraction_of_cells():
    points = np.random.default_rng(0).normal(0, 0.125, (2000, 64))
    probes, _ = Quantiser.fit(points, cells=10_000).coarse.cells_near(
        points, reach=3.5 * 0.2 / 8
    )
    assert set(probes) == set(range(2000)) and len(probes) / 2000 < 100


def test_corpus_queries_match_sql(spark, corpus_dir):
    assert_matches_sql(
        queries.top_inner_products(spark, corpus_dir),
        queries_sql.TOP_INNER_PRODUCTS,
        corpus_dir,
    )
    assert_matches_sql(
        queries.embedding_components(spark, corpus_dir),
        queries_sql.EMBEDDING_COMPONENTS,
        corpus_dir,
    )

"""Exact top-k integer inner product search, using score-at-a-time traversal of an impact-ordered index."""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.llm.ragged import Ragged, batch_slices, concat_ranges, run_offsets
from shelfrank.llm.tasks import quoted_col, prepare_workers
from shelfrank.llm.vectors import as_matrix, is_finite

_SEGMENT_SCHEMA = (
    "shard long, impact long, dimension long, rows array<int>, weights array<long>, "
    "vec_ids array<long>, copies array<long>"
)
_HIT_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]
)
_CELLS_PER_BATCH = 1 << 18
# Rescoring this many vectors per requested hit is cheaper than reading the next segments.
_RESCORED_PER_HIT = 8
# Bounds are widened by this fraction of the maximum possible score, which far exceeds any rounding error.
_ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class ImpactIndex:
    """Posting segments, one per shard, impact and dimension, plus one row per shard listing its vectors."""

    segments: DataFrame
    shards: int


def quantise(
    vectors: DataFrame,
    scale: float = 64,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Quantise each element to ``floor(scale * x)`` and return ``vec_id`` and ``weights``, ignoring other columns.

    Drops rows with a null id, vectors that are null or contain a null or non-finite element, and vectors
    whose squared norm would overflow a 64-bit integer.
    """
    scaled = F.transform(
        quoted_col(vector_column).cast("array<double>"), lambda x: x * scale
    )
    rows = vectors.select(
        quoted_col(id_column).cast("long").alias("vec_id"), scaled.alias("scaled")
    )
    fits_int64 = (
        F.aggregate("scaled", F.lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) ** 2)
        < 2.0**63
    )
    valid_rows = rows.where(
        F.col("vec_id").isNotNull() & is_finite(F.col("scaled")) & fits_int64
    )
    return valid_rows.select(
        "vec_id", F.transform("scaled", lambda x: F.floor(x)).alias("weights")
    )


def build_index(vectors: DataFrame, shard_postings: int = 1 << 20) -> ImpactIndex:
    """Index the output of ``quantise``, storing duplicate rows once. A posting's impact is its weight's bit length."""
    prepare_workers(vectors.sparkSession)
    distinct = vectors.groupBy("vec_id", "weights").agg(F.count("*").alias("copies"))
    sharded, num_shards = _deal(distinct, "shard", shard_postings)
    return ImpactIndex(
        sharded.groupBy("shard").applyInArrow(_index_shard, _SEGMENT_SCHEMA), num_shards
    )


def search(
    index: ImpactIndex, queries: DataFrame, k: int, block_weights: int = 1 << 19
) -> DataFrame:
    """Return the exact top ``k`` hits for each row of ``queries`` as ``query_id, rank, vec_id, score``.

    Each (query block, shard) pair is processed in one task. Segments are accumulated in descending impact order,
    and the unread postings bound how much a score can still change. A query terminates early only once these bounds
    leave few top-k candidates. Those candidates are rescored exactly, and the per-shard results are merged.

    Ties are broken by ascending id, and a query returns fewer than ``k`` hits only if it has fewer candidates.
    Vectors with the query's own id are excluded; other duplicate rows count as separate candidates. Queries are
    deduplicated by id, keeping the smallest vector. Missing elements count as 0. If either input is empty, no rows
    are returned.
    """
    query_blocks, num_blocks = _deal(
        queries.groupBy("vec_id").agg(F.min("weights").alias("weights")),
        "block",
        block_weights,
    )
    segments = index.segments.withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_blocks - 1)))
    )
    query_blocks = query_blocks.withColumn(
        "shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(index.shards - 1)))
    )
    hits = (
        segments.groupBy("shard", "block")
        .cogroup(query_blocks.groupBy("shard", "block"))
        .applyInArrow(
            lambda shard, block: _search_shard(shard, block, k),
            "query_id long, vec_id long, score long",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


class _ImpactTier(NamedTuple):
    """The weight matrix for one impact level, and each vector's L2 norm over the remaining lower-impact tiers."""

    weights: np.ndarray
    unread: np.ndarray


class Shard:
    """In-memory representation of one shard's segments within a task."""

    def __init__(self, segments: pa.Table) -> None:
        self._ids, self._copies = (
            pc.list_flatten(segments[name]).to_numpy() for name in ("vec_ids", "copies")
        )
        rows, weights = (
            Ragged.of_lists(segments[name].combine_chunks())
            for name in ("rows", "weights")
        )
        impacts, dimensions = (
            np.repeat(segments[name].to_numpy(), rows.lengths)
            for name in ("impact", "dimension")
        )
        self.width = int(dimensions.max(initial=0)) + 1
        self._vectors = np.zeros((len(self._ids), self.width), np.int64)
        self._tiers = []
        for impact in np.unique(segments["impact"]):
            self._tiers.insert(
                0,
                _ImpactTier(
                    np.zeros(self._vectors.T.shape),
                    np.linalg.norm(self._vectors, axis=1),
                ),
            )
            posting_idx = np.flatnonzero(impacts == impact)
            self._tiers[0].weights[
                dimensions[posting_idx], rows.values[posting_idx]
            ] = weights.values[posting_idx]
            self._vectors[rows.values[posting_idx], dimensions[posting_idx]] = (
                weights.values[posting_idx]
            )
        self._margin = _ROUNDING_MARGIN * np.linalg.norm(self._vectors, axis=1).max()
        self.tiers_skipped = 0

    def __len__(self) -> int:
        return len(self._ids)

    def best(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pa.Table:
        """Return this shard's top ``k`` vectors for each query."""
        query_idx, row_idx = self._possible_members(query_ids, queries, k)
        scores = np.zeros(len(query_idx), np.int64)
        for batch in batch_slices(
            np.full(len(query_idx), self.width), _CELLS_PER_BATCH
        ):
            scores[batch] = np.einsum(
                "ij,ij->i", queries[query_idx[batch]], self._vectors[row_idx[batch]]
            )
        order = np.lexsort((self._ids[row_idx], -scores, query_idx))
        top_k = order[concat_ranges(0, np.diff(run_offsets(query_idx[order]))) < k]
        top_k = np.repeat(top_k, np.minimum(self._copies[row_idx[top_k]], k))
        return pa.table(
            [query_ids[query_idx[top_k]], self._ids[row_idx[top_k]], scores[top_k]],
            _HIT_SCHEMA,
        )

    def _possible_members(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> np.ndarray:
        """Return the (query, row) index pairs whose upper bound is at least the query's k-th highest lower bound."""
        accumulators = np.where(query_ids[:, None] == self._ids, -np.inf, 0.0)
        query_norms = np.linalg.norm(queries, axis=1)
        pending = np.arange(len(queries))
        candidates = []
        kth = min(max(len(self) - k, 0), len(self) - 1)
        for tiers_read, tier in enumerate(self._tiers, 1):
            accumulators += queries[pending].astype(np.float64) @ tier.weights
            # By the Cauchy-Schwarz inequality, the unread postings cannot change a score by more than this.
            slack = np.outer(query_norms[pending], tier.unread + self._margin)
            lower_bounds = accumulators - slack
            lower_bounds.partition(kth, axis=1)
            is_candidate = accumulators + slack >= np.maximum(
                lower_bounds[:, kth, None], np.finfo(np.float64).min
            )
            is_done = (
                np.count_nonzero(is_candidate, axis=1) <= _RESCORED_PER_HIT * k
            ) | (not tier.unread.any())
            query_idx, row_idx = np.nonzero(is_candidate[is_done])
            candidates.append(np.stack([pending[is_done][query_idx], row_idx]))
            self.tiers_skipped += is_done.sum() * max(
                len(self._tiers) - 1 - tiers_read, 0
            )
            if is_done.all():
                break
            if is_done.any():
                pending = pending[~is_done]
                accumulators = accumulators[~is_done]
        return np.hstack(candidates)


def _deal(
    vectors: DataFrame, column: str, weights_per_partition: int
) -> tuple[DataFrame, int]:
    """Assign vectors to hash partitions of about the given size, returning the rows and the partition count."""
    count, width = vectors.agg(F.count("*"), F.max(F.size("weights"))).first()
    num_partitions = max(
        1, min(count, math.ceil(count * (width or 1) / weights_per_partition))
    )
    return (
        vectors.withColumn(
            column, F.pmod(F.xxhash64("vec_id", "weights"), F.lit(num_partitions))
        ),
        num_partitions,
    )


def _index_shard(key: tuple, vectors: pa.Table) -> pa.Table:
    weights = Ragged.of_lists(vectors["weights"].combine_chunks())
    nonzero_idx = np.flatnonzero(weights.values)
    impacts = np.frexp(weights.values)[1].astype(np.int64)
    dimensions = concat_ranges(0, weights.lengths)
    order = nonzero_idx[np.lexsort((dimensions[nonzero_idx], -impacts[nonzero_idx]))]
    starts = run_offsets(impacts[order], dimensions[order])
    posting_offsets = np.append(starts, len(order))
    vector_offsets = np.append(np.zeros_like(starts), len(vectors))
    return pa.table(
        {
            "shard": np.full(len(starts), key[0].as_py()),
            "impact": np.append(impacts[order[starts[:-1]]], 0),
            "dimension": np.append(dimensions[order[starts[:-1]]], 0),
            "rows": Ragged(
                weights.owners()[order].astype(np.int32), posting_offsets
            ).to_lists(),
            "weights": Ragged(weights.values[order], posting_offsets).to_lists(),
            "vec_ids": Ragged(vectors["vec_id"].to_numpy(), vector_offsets).to_lists(),
            "copies": Ragged(vectors["copies"].to_numpy(), vector_offsets).to_lists(),
        }
    )


def _search_shard(segments: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    if not len(segments) or not len(queries):
        return _HIT_SCHEMA.empty_table()
    shard = Shard(segments)
    ids = queries["vec_id"].to_numpy()
    weights = as_matrix(queries["weights"], shard.width)
    batches = batch_slices(np.full(len(ids), len(shard)), _CELLS_PER_BATCH)
    return pa.concat_tables(
        shard.best(ids[batch], weights[batch], k) for batch in batches
    ).combine_chunks()

"""Executor-side operations for the Jaccard join.

A *tile* holds the rows that are compared with each other: either one slice of a group (``low == high``) or two.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.llm.components import LinkAccumulator, union_edges
from shelfrank.llm.minhash import BayesianPruner, shingle_sets, signatures
from shelfrank.llm.ragged import (
    Ragged,
    lengths_to_offsets,
    batch_slices,
    concat_ranges,
    records,
    run_offsets,
)
from shelfrank.llm.tasks import BATCH_BYTES

_CELLS_PER_BATCH = 1 << 22
_PAIRS_PER_BATCH = 1 << 17
_ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class JaccardMatcher:
    """Compute MinHash signatures, prune pairs by signature and verify the rest by exact Jaccard similarity."""

    threshold: float
    words_per_shingle: int
    signature_length: int
    pruner: BayesianPruner

    def sign(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's MinHash ``signature`` and a ``digest`` of its shingle set (null if the set is empty)."""
        sets = self._shingles(texts)
        digests = [
            blake2b(row, digest_size=16).digest() if row else None
            for row in sets.to_binary().to_pylist()
        ]
        minhashes = [row.tobytes() for row in signatures(sets, self.signature_length)]
        return records(
            digest=pa.array(digests, pa.binary()),
            signature=pa.array(minhashes, pa.binary()),
        )

    def connect(
        self, rows: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield a spanning forest of the pairs in each tile that survive pruning.

        Each row is compared with later rows at increasing strides, skipping pairs that are already connected.
        """
        nodes, first_idx, node_idx = np.unique(
            rows["node"].to_numpy(), return_index=True, return_inverse=True
        )
        minhashes = _signature_matrix(rows)[first_idx]
        roots = np.arange(len(nodes))
        tiles, stride = Ragged(node_idx, offsets), 1
        while len(tiles):
            positions = concat_ranges(tiles.starts, tiles.lengths - stride)
            left = tiles.values[positions]
            right = tiles.values[positions + stride]
            disconnected = roots[left] != roots[right]
            union_edges(
                roots,
                *self.pruner.survivors(
                    minhashes, left[disconnected], right[disconnected]
                )
            )
            row_roots = roots[tiles.values]
            stride = stride + 1
            has_multiple_roots = np.minimum.reduceat(
                row_roots, tiles.starts
            ) < np.maximum.reduceat(row_roots, tiles.starts)
            tiles = tiles.take(
                np.flatnonzero(has_multiple_roots & (tiles.lengths > stride))
            )
        non_root_idx = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch(
            {"node": nodes[non_root_idx], "root": nodes[roots[non_root_idx]]}
        )

    def verify(
        self, rows: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Verify and aggregate each tile's links, either within its single slice or between its two slices."""
        accumulator = LinkAccumulator(
            rows["node"].to_numpy(), rows["copies"].to_numpy()
        )
        for start, stop in pairwise(offsets.tolist()):
            tile = rows[start:stop]
            low, high = (
                np.flatnonzero(tile["slice"].to_numpy() == tile[side].to_numpy())
                for side in ("low", "high")
            )
            is_candidate = self._likely_pairs(_signature_matrix(tile), low, high)
            if is_candidate.any():
                sets = self._shingles(tile["text"])
                intersection = _intersection_sizes(sets, low, high)
                union = sets.lengths[low, None] + sets.lengths[high] - intersection
                left, right = np.nonzero(
                    is_candidate & (intersection / union >= self.threshold)
                )
                accumulator.add(start + low[left], start + high[right])
        yield accumulator.rows()

    def centre(self, members: pa.Table) -> pa.Table:
        """Compute a group's centre: the shingles present in more than half of the given members."""
        shingles, doc_freq = np.unique(
            self._shingles(members["text"].combine_chunks()).values, return_counts=True
        )
        return pa.table(
            {
                "group": members["group"][:1],
                "centre": [shingles[2 * doc_freq > len(members)].tobytes()],
            }
        )

    def is_central(self, texts: pa.Array, centres: pa.Array) -> pa.Array:
        """Return whether each text is within half the threshold distance of its centre, so any two such texts link."""
        sets, flags = self._shingles(texts), []
        for row_idx, centre_bytes in enumerate(centres):
            shingles = sets.row(row_idx)
            centre = np.frombuffer(centre_bytes.as_py(), np.uint64)
            overlap = len(np.intersect1d(shingles, centre, assume_unique=True))
            flags.append(
                overlap / (len(shingles) + len(centre) - overlap)
                > (1 + self.threshold) / 2 + _ROUNDING_MARGIN
            )
        return pa.array(flags, pa.bool_())

    def _likely_pairs(
        self, minhashes: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the (``low``, ``high``) pairs that survive pruning, marking same-slice pairs only once."""
        is_candidate = np.zeros((len(minhashes), len(minhashes)), bool)
        for batch in batch_slices(np.full(len(low), len(high)), _PAIRS_PER_BATCH):
            left = np.repeat(low[batch], len(high))
            right = np.tile(high, len(low[batch]))
            pair_mask = (left < right) | (len(low) < len(minhashes))
            is_candidate[
                self.pruner.survivors(minhashes, left[pair_mask], right[pair_mask])
            ] = True
        return is_candidate[np.ix_(low, high)]

    def _shingles(self, texts: pa.Array) -> Ragged:
        batches = batch_slices(pc.binary_length(texts).to_numpy(), BATCH_BYTES)
        parts = [
            shingle_sets(texts[batch], self.words_per_shingle) for batch in batches
        ]
        lengths = np.concatenate([part.lengths for part in parts])
        return Ragged(
            np.concatenate([part.values for part in parts]), lengths_to_offsets(lengths)
        )


def _signature_matrix(rows: pa.RecordBatch) -> np.ndarray:
    return Ragged.of_texts(rows["signature"]).values.reshape(len(rows), -1)


def _intersection_sizes(sets: Ragged, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Count the shingles each ``low`` set shares with every other ``high`` set by multiplying incidence matrices."""
    order = np.argsort(sets.values)
    postings = Ragged(sets.owners()[order], run_offsets(sets.values[order]))
    shared_shingles = np.flatnonzero(postings.lengths > 1)
    counts = np.zeros((len(low), len(high)))
    for batch in batch_slices(
        np.full(len(shared_shingles), len(sets)), _CELLS_PER_BATCH
    ):
        columns = postings.take(shared_shingles[batch])
        incidence = np.zeros((len(sets), len(columns)), np.float32)
        incidence[columns.values, columns.owners()] = 1
        counts += incidence[low] @ incidence[high].T
    return counts

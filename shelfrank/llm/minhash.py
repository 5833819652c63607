"""Word shingling, MinHash signatures and Bayesian pruning of candidate pairs."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.llm.ragged import (
    GOLDEN_RATIO,
    Ragged,
    hash_spans,
    lengths_to_offsets,
    batch_slices,
    concat_ranges,
    run_offsets,
    splitmix64,
)

# Signatures store one byte per MinHash value and are compared this many values at a time.
VALUES_PER_STEP = 32

_SHINGLES_PER_BATCH = 1 << 16


def word_hashes(texts: pa.Array) -> Ragged:
    """Lowercase each text, split it on whitespace and hash each word."""
    word_lists = pc.utf8_split_whitespace(pc.utf8_lower(texts))
    words = Ragged.of_texts(word_lists.flatten())
    non_empty = np.flatnonzero(words.lengths)
    offsets = np.searchsorted(
        non_empty, lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
    )
    return Ragged(
        hash_spans(words.values, words.starts[non_empty], words.lengths[non_empty]),
        offsets,
    )


def shingle_sets(texts: pa.Array, words_per_shingle: int) -> Ragged:
    """Return each text's distinct 64-bit shingle hashes in ascending order.

    A text with at least one word but fewer than ``words_per_shingle`` produces a single shingle.
    """
    words = word_hashes(texts)
    counts = np.maximum(
        words.lengths - words_per_shingle + 1, np.minimum(words.lengths, 1)
    )
    starts = concat_ranges(words.starts, counts)
    word_counts = np.repeat(words.lengths, counts)
    hashes = np.zeros(len(starts), np.uint64)
    for step in range(words_per_shingle):
        hashes = (hashes ^ hashes >> 29) * GOLDEN_RATIO
        hashes += words.values.take(starts + step, mode="clip") * (word_counts > step)
    shingles = Ragged(splitmix64(hashes), lengths_to_offsets(counts))
    for row in np.flatnonzero(counts > 1):
        shingles.row(row).sort()
    is_new = np.zeros(len(starts) + 1, bool)
    is_new[run_offsets(shingles.values)] = is_new[shingles.offsets] = True
    return shingles.where(is_new[:-1])


def signatures(sets: Ragged, num_perm: int) -> np.ndarray:
    """Return a MinHash signature per set, with one byte for each of ``num_perm`` permutations. Empty sets get zeros."""
    multipliers = (
        splitmix64(np.arange(1, num_perm + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    min_hashes = np.zeros((num_perm, len(sets)), np.uint32)
    for rows in batch_slices(sets.lengths, _SHINGLES_PER_BATCH):
        batch = sets.slice(rows)
        non_empty = np.flatnonzero(batch.lengths)
        values = batch.values.astype(np.uint32)
        starts = batch.starts[non_empty]
        columns = rows.start + non_empty
        for min_hash, multiplier in zip(min_hashes, multipliers, strict=True):
            min_hash[columns] = np.minimum.reduceat(values * multiplier, starts)
    return np.ascontiguousarray(splitmix64(min_hashes.T.astype(np.uint64)), np.uint8)


class BayesianPruner:
    """Prunes pairs that are unlikely to reach a Jaccard threshold (BayesLSH, Satuluri and Parthasarathy, 2012).

    Under a uniform prior, m matches among n compared values give a posterior over the similarity. A pair is pruned
    as soon as its posterior probability of reaching the threshold falls below ``tolerance``.
    """

    def __init__(self, threshold: float, tolerance: float, num_perm: int) -> None:
        self.least_matches = [
            next(
                (
                    matches
                    for matches in range(n_compared)
                    if posterior(matches, n_compared, threshold) >= tolerance
                ),
                n_compared,
            )
            for n_compared in range(VALUES_PER_STEP, num_perm + 1, VALUES_PER_STEP)
        ]

    def survivors(
        self, signature_matrix: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate pairs that pass every pruning step, as row indices into ``signature_matrix``."""
        matches = np.zeros(len(left), np.int16)
        for step, min_matches in enumerate(self.least_matches):
            values = signature_matrix[
                :, step * VALUES_PER_STEP : (step + 1) * VALUES_PER_STEP
            ]
            matches += np.bitwise_count(
                np.packbits(values[left] == values[right]).view(np.uint32)
            )
            keep_idx = np.flatnonzero(matches >= min_matches)
            left = left[keep_idx]
            right = right[keep_idx]
            matches = matches[keep_idx]
        return left, right


def posterior(matches: int, n_compared: int, threshold: float) -> float:
    """Return the probability that similarity is at least ``threshold``, given ``matches`` out of ``n_compared``."""
    similarity = (np.arange(2000) + 0.5) / 2000
    # Different MinHash values collide on the stored byte with probability 1/256.
    match_prob = similarity + (1 - similarity) / 256
    log_likelihood = matches * np.log(match_prob) + (n_compared - matches) * np.log1p(
        -match_prob
    )
    density = np.exp(log_likelihood - log_likelihood.max())
    return float(density[similarity >= threshold].sum() / density.sum())

"""Vectorized byte-pair encoding (BPE) merges over ragged arrays of symbol sequences."""

import heapq
from collections.abc import Mapping
from typing import Self

import numpy as np
import pandas as pd

from shelfrank.llm.ragged import Ragged, lengths_to_offsets, batch_slices, concat_ranges

MERGE_TOMBSTONE = -1
# Each vectorized step scans the whole sequence, so a heap is faster for longer ones. The output is identical.
MAX_VECTORIZED_LENGTH = 256

_SYMBOLS_PER_BATCH = 1 << 17
_SYMBOL_BITS, _PLACE_BITS = 22, 18
_SEPARATOR = (1 << _SYMBOL_BITS) - 1
_NO_MERGE = np.iinfo(np.int64).max


class MergeRules:
    """BPE rules ``(left, right) -> (rank, merged)``, applied lowest rank first and leftmost first on ties."""

    def __init__(self, rules: Mapping[tuple[int, int], tuple[int, int]]) -> None:
        self._rules = dict(rules)
        left, right = np.array(list(rules), np.int64).reshape(-1, 2).T
        rank, merged = np.array(list(rules.values()), np.int64).reshape(-1, 2).T
        self._pairs = pd.Index(left << _SYMBOL_BITS | right)
        self._priorities = np.append(
            rank << (_PLACE_BITS + _SYMBOL_BITS) | merged, _NO_MERGE
        )

    @classmethod
    def of_model(cls, model: dict) -> Self:
        """Load the rules from the ``model`` section of a ``tokenizer.json`` file."""
        vocab = model["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        return cls(
            {
                (vocab[left], vocab[right]): (rank, vocab[left + right])
                for rank, (left, right) in enumerate(pairs)
            }
        )

    def apply(self, sequences: Ragged) -> np.ndarray:
        """Apply all merges. Each token is stored at its first symbol's position, with ``MERGE_TOMBSTONE`` elsewhere."""
        tokens = Ragged(sequences.values.astype(np.int32), sequences.offsets)
        lengths = sequences.lengths
        for row in np.flatnonzero(lengths > MAX_VECTORIZED_LENGTH):
            tokens.row(row)[:] = self._merge_by_heap(tokens.row(row).tolist())
        short_rows = np.flatnonzero((lengths > 1) & (lengths <= MAX_VECTORIZED_LENGTH))
        for batch in batch_slices(lengths[short_rows] + 1, _SYMBOLS_PER_BATCH):
            self._merge_in_step(
                tokens.values,
                sequences.starts[short_rows[batch]],
                lengths[short_rows[batch]],
            )
        return tokens.values

    def _merge_in_step(
        self, tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge in place, applying the best pair of each unfinished sequence per step. Separators end sequences."""
        lengths = lengths + 1
        source_idx = concat_ranges(starts, lengths)
        symbols = tokens.take(source_idx, mode="clip")
        symbols[np.cumsum(lengths) - 1] = _SEPARATOR
        positions = np.arange(len(symbols), dtype=np.int32)
        priority = self._priority(symbols, np.roll(symbols, -1), positions)
        while len(lengths):
            best = np.minimum.reduceat(priority, lengths_to_offsets(lengths)[:-1])
            best_in_sequence = np.repeat(best, lengths)
            keep_mask = best_in_sequence != _NO_MERGE
            merge_idx = np.flatnonzero(keep_mask & (priority == best_in_sequence))
            symbols[merge_idx] = priority[merge_idx] & _SEPARATOR
            tokens[source_idx[positions[merge_idx]]] = symbols[merge_idx]
            tokens[source_idx[positions[merge_idx + 1]]] = MERGE_TOMBSTONE
            priority[merge_idx - 1] = self._priority(
                symbols[merge_idx - 1], symbols[merge_idx], positions[merge_idx - 1]
            )
            priority[merge_idx] = self._priority(
                symbols[merge_idx], symbols[merge_idx + 2], positions[merge_idx]
            )
            keep_mask[merge_idx + 1] = False
            keep_idx = np.flatnonzero(keep_mask)
            symbols = symbols[keep_idx]
            positions = positions[keep_idx]
            priority = priority[keep_idx]
            lengths = lengths[best != _NO_MERGE] - 1

    def _priority(
        self, left: np.ndarray, right: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Bit-pack each pair's rank, position and merged symbol, so that the minimum identifies the next merge."""
        rule_idx = self._pairs.get_indexer(
            left.astype(np.int64) << _SYMBOL_BITS | right
        )
        return self._priorities[rule_idx] | positions.astype(np.int64) << _SYMBOL_BITS

    def _merge_by_heap(self, symbols: list[int]) -> list[int]:
        symbols.append(_SEPARATOR)
        prev_idx = list(range(-1, len(symbols)))
        next_idx = list(range(1, len(symbols) + 1))
        heap = []

        def push_candidate(left: int, right: int) -> None:
            if rule := self._rules.get((symbols[left], symbols[right])):
                heapq.heappush(heap, (rule[0], left, rule[1]))

        for position in range(len(symbols) - 1):
            push_candidate(position, position + 1)
        while heap:
            rank, left, merged = heapq.heappop(heap)
            right = next_idx[left]
            if self._rules.get((symbols[left], symbols[right])) == (rank, merged):
                symbols[left], symbols[right] = merged, MERGE_TOMBSTONE
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                push_candidate(prev_idx[left], left)
                push_candidate(left, next_idx[left])
        return symbols[:-1]

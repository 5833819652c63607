"""Task-local suffix operations on a byte buffer: anchor (minimiser) hashing and depth-limited radix sorting."""

import numpy as np

from shelfrank.llm.ragged import (
    GOLDEN_RATIO,
    Ragged,
    sliding_number_view,
    concat_ranges,
    run_offsets,
    splitmix64,
)

DIGIT_BYTES = 4

_WINDOWS_PER_BATCH = 1 << 15


def group_equal_windows(data: np.ndarray, suffixes: np.ndarray, depth: int) -> Ragged:
    """Return the groups of two or more suffixes that share their first ``depth`` bytes, in lexicographic order.

    Uses a most-significant-digit radix sort that stops at ``depth``. Each pass sorts within the current groups by
    the next digit, skips groups whose digits are all equal, and drops singleton groups.
    """
    digits = sliding_number_view(data, f">u{DIGIT_BYTES}")
    suffixes = suffixes.copy()
    is_group_start = np.arange(len(suffixes)) == 0
    for offset in (*range(0, depth - DIGIT_BYTES, DIGIT_BYTES), depth - DIGIT_BYTES):
        digit = digits[offset:][suffixes].astype(np.uint32)
        mismatch_idx = np.flatnonzero((digit[1:] != digit[:-1]) & ~is_group_start[1:])
        if len(mismatch_idx):
            group_ids = np.cumsum(is_group_start)
            needs_sort = np.zeros(group_ids[-1] + 1, bool)
            needs_sort[group_ids[mismatch_idx]] = True
            unsorted_idx = np.flatnonzero(needs_sort[group_ids])
            order = unsorted_idx[
                np.argsort(
                    group_ids[unsorted_idx] << 8 * DIGIT_BYTES | digit[unsorted_idx]
                )
            ]
            suffixes[unsorted_idx], digit[unsorted_idx] = suffixes[order], digit[order]
            is_group_start[1:] |= digit[1:] != digit[:-1]
        is_singleton = is_group_start & np.roll(is_group_start, -1)
        if is_singleton.any():
            suffixes = suffixes[~is_singleton]
            is_group_start = is_group_start[~is_singleton]
    return Ragged(suffixes, np.flatnonzero(np.append(is_group_start, True)))


def anchor_length(depth: int) -> int:
    """Return the anchor length in bytes: about half a window, to be selective yet shared by many adjacent windows."""
    return 8 * max(1, depth // 16)


def max_run_length(depth: int) -> int:
    """Return the number of consecutive windows that can contain the same occurrence of an anchor."""
    return depth - anchor_length(depth) + 1


def anchored_runs(
    texts: Ragged, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group each text's ``depth``-byte windows into runs by anchor, returning start offsets, window counts and anchors.

    A window's anchor is the minimum hash of its substrings of ``anchor_length`` bytes, so equal windows share an anchor.
    """
    n_valid = np.maximum(texts.lengths - depth + 1, 0)
    is_valid_start = np.repeat(
        np.resize([True, False], 2 * len(texts)),
        np.stack([n_valid, texts.lengths - n_valid], 1).ravel(),
    )
    batches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))]
    for start in range(0, len(texts.values) - depth + 1, _WINDOWS_PER_BATCH):
        anchors = _compute_anchors(
            texts.values[start : start + _WINDOWS_PER_BATCH + depth - 1], depth
        )
        is_valid = is_valid_start[start : start + len(anchors)]
        offsets = run_offsets(anchors, is_valid)
        runs = np.flatnonzero(is_valid[offsets[:-1]])
        batches.append(
            (
                start + offsets[runs],
                offsets[runs + 1] - offsets[runs],
                anchors[offsets[runs]],
            )
        )
    starts, window_counts, anchors = map(np.concatenate, zip(*batches, strict=True))
    # In periodic text the same anchor recurs, so a run can exceed the maximum length and must be split.
    max_length = max_run_length(depth)
    n_chunks = (window_counts + max_length - 1) // max_length
    run_idx = np.repeat(np.arange(len(n_chunks)), n_chunks)
    offset_in_run = concat_ranges(0, n_chunks) * max_length
    return (
        starts[run_idx] + offset_in_run,
        np.minimum(window_counts[run_idx] - offset_in_run, max_length),
        splitmix64(anchors)[run_idx],
    )


def _compute_anchors(data: np.ndarray, depth: int) -> np.ndarray:
    word_hashes = sliding_number_view(data) * GOLDEN_RATIO
    word_hashes ^= word_hashes >> 32
    hashes = np.zeros(len(data) - anchor_length(depth) + 1, np.uint64)
    for offset in range(0, anchor_length(depth), 8):
        hashes += word_hashes[offset : offset + len(hashes)]
        hashes *= GOLDEN_RATIO
    covered = 1
    while step := min(covered, max_run_length(depth) - covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes

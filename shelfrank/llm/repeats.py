"""Exact substring deduplication across documents, using a depth-limited suffix sort."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfrank.llm.parcels import FAN_OUT, PAYLOAD_SCHEMA, ShuffleRoute
from shelfrank.llm.ragged import (
    Ragged,
    hash_spans,
    is_continuation,
    to_list_array,
    batch_slices,
    concat_ranges,
    records,
    run_offsets,
)
from shelfrank.llm.suffixes import anchored_runs, group_equal_windows, max_run_length
from shelfrank.llm.tasks import quoted_col, prepare_workers, sanitized_text_col
from shelfrank.workspace import materialize

_RESULT_SCHEMA = "n_bytes long, n_removed long, removed_spans array<struct<start: long, end: long>>, kept_bytes binary"
_BUCKETS_PER_BLOCK = 4
_BYTES_PER_ROW = 64
_WINDOWS_PER_BATCH = 1 << 18

# A mark describes a run of windows in a block. Its `fate` field holds either one of these two statuses or a
# back-reference: the start offset of an identical run in the same document, whose status it inherits.
_UNDECIDED, _REMOVED = -2, -1
_OCCURRENCE_DTYPE = np.dtype(
    [("to", "u4"), ("block", "u4"), ("tag", "u4"), ("runs", "u4"), ("shared", "?")]
)
_NOTIFICATION_DTYPE = np.dtype(
    [("to", "u4"), ("shard", "u4"), ("tag", "u4"), ("hot", "?")]
)
_MARK_DTYPE = np.dtype(
    [("to", "u4"), ("start", "i4"), ("windows", "i4"), ("fate", "i4")]
)


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = 8 << 20,
    hot_runs: int = 10_000,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that also occurs in a document with a smaller id.

    Documents are partitioned into blocks of about ``block_bytes``, which are then processed in three passes:

    1. Compute each window's anchor (a minimiser hash, the same for identical windows) and notify each block of
       its anchors that occur in multiple documents. Only windows with such an anchor can be duplicates.
    2. Shuffle those windows, as runs of overlapping windows, into buckets by anchor. Each bucket radix sorts its
       suffixes to depth ``min_bytes``, so hash collisions cannot cause false matches. A block sends the bytes of
       identical runs only once. To limit skew, an anchor with more than ``hot_runs`` runs is spread across all
       buckets by window content.
    3. In each group of identical windows, mark those outside the earliest document and remove them from their
       source blocks.

    Adds ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal, in UTF-8 bytes, end exclusive) and ``kept_bytes``,
    replacing existing columns with these names. The text column holds the remaining text, without any partially
    removed characters.

    Null texts stay null and count as empty. Rows with the same id are not deduplicated against each other, and
    rows with a null id are excluded from matching. Each input row produces one output row, regardless of length.
    """
    if min_bytes < 8:
        raise ValueError("windows must be at least 8 bytes long")
    prepare_workers(docs.sparkSession)
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    input_columns = docs.drop(*result_schema.names).columns
    aliases = {
        name: f"c{i}" for i, name in enumerate(input_columns) if name != text_column
    }
    passthrough_columns = [
        quoted_col(name).alias(alias) for name, alias in aliases.items()
    ]
    rows = docs.select(
        quoted_col(id_column).cast("long").alias("doc_id"),
        sanitized_text_col(text_column).alias("text"),
        F.struct(
            quoted_col(text_column).isNotNull().alias("has_text"), *passthrough_columns
        ).alias("rest"),
    )
    partitioned, n_blocks = _deal(rows, block_bytes)
    passes = _Passes.over(n_blocks, min_bytes, hot_runs, fan_out)

    # All three passes read the same columns, so Spark shuffles the texts once and reuses the exchange.
    blocks = partitioned.groupBy("block")
    occurrences = passes.sightings.deliver(
        blocks.applyInArrow(lambda key, rows: passes.sight(key, rows), PAYLOAD_SCHEMA)
    )
    notifications = occurrences.groupBy("address").applyInArrow(
        lambda key, rows: passes.notify(key, rows), PAYLOAD_SCHEMA
    )
    fragments = blocks.cogroup(
        passes.notices.deliver(notifications).groupBy("address")
    ).applyInArrow(
        lambda key, rows, payloads: passes.cut_fragments(key, rows, payloads),
        PAYLOAD_SCHEMA,
    )
    buckets = passes.fragments.deliver(fragments).groupBy("address")
    marks = passes.marks.deliver(
        buckets.applyInArrow(
            lambda key, rows: passes.sort_bucket(key, rows), PAYLOAD_SCHEMA
        )
    )
    schema = StructType(
        [partitioned.schema["text"], partitioned.schema["rest"], *result_schema]
    )
    deduplicated = blocks.cogroup(marks.groupBy("address")).applyInArrow(
        lambda rows, payloads: passes.clean(rows, payloads).cast(
            to_arrow_schema(schema)
        ),
        schema,
    )
    text = F.when(F.col("rest.has_text"), F.col("text"))
    restored_columns = [
        (F.col("rest")[aliases[name]] if name in aliases else text).alias(name)
        for name in input_columns
    ]
    return deduplicated.select(*restored_columns, *result_schema.names)


def _deal(rows: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Add a ``block`` id that is stable across recomputation, and return the rows with the number of blocks."""
    row_hash = F.xxhash64("doc_id", "text")
    size = F.octet_length("text") + _BYTES_PER_ROW
    sizes_by_hash = rows.groupBy(row_hash).agg(
        F.sum(size).alias("size"), (F.sum(size) - F.max(size)).alias("repeats")
    )
    total_bytes, max_duplicate_bytes = sizes_by_hash.agg(
        F.zeroifnull(F.sum("size")), F.zeroifnull(F.max("repeats"))
    ).first()
    n_blocks = max(
        math.ceil(total_bytes / block_bytes),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    if max_duplicate_bytes <= block_bytes:
        return rows.withColumn("block", F.pmod(row_hash, F.lit(n_blocks))), n_blocks
    # Identical rows can only be distinguished by position, which is non-deterministic until materialised.
    block_by_position = F.pmod(
        F.xxhash64(F.monotonically_increasing_id()), F.lit(n_blocks)
    )
    return materialize(rows.withColumn("block", block_by_position), "blocks"), n_blocks


class _DocumentBlock:
    """A block's documents, sorted so that byte offsets are stable across passes and task retries."""

    def __init__(self, rows: pa.Table) -> None:
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.texts = Ragged.of_texts(self.rows["text"].combine_chunks())
        # Null ids sort last.
        self._ids = pc.drop_null(self.rows["doc_id"]).to_numpy()

    def runs(self, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return anchored_runs(self.texts.slice(slice(0, len(self._ids))), depth)

    def id_at(self, positions: np.ndarray) -> np.ndarray:
        return self._ids[np.searchsorted(self.texts.offsets, positions, "right") - 1]


@dataclass(frozen=True)
class _Passes:
    """The task functions for each stage, in execution order, and the shuffle routes between them."""

    depth: int
    hot_runs: int
    sightings: ShuffleRoute
    notices: ShuffleRoute
    fragments: ShuffleRoute
    marks: ShuffleRoute

    @classmethod
    def over(cls, n_blocks: int, depth: int, hot_runs: int, fan_out: int) -> "_Passes":
        content_field = ("content", f"V{max_run_length(depth) + depth - 1}")
        fragment_dtype = np.dtype(
            [*_MARK_DTYPE.descr, ("block", "u4"), ("doc_id", "i8"), content_field]
        )
        route_specs = [
            (_OCCURRENCE_DTYPE, n_blocks),
            (_NOTIFICATION_DTYPE, n_blocks),
            (fragment_dtype, n_blocks * _BUCKETS_PER_BLOCK),
            (_MARK_DTYPE, n_blocks),
        ]
        return cls(
            depth,
            hot_runs,
            *(
                ShuffleRoute(dtype, n_groups, fan_out)
                for dtype, n_groups in route_specs
            ),
        )

    def sight(self, key: tuple, rows: pa.Table) -> pa.Table:
        """Emit one occurrence record per distinct anchor in a block, routed to the shard that aggregates it."""
        block = _DocumentBlock(rows)
        block_id = key[0].as_py()
        starts, _, anchors = block.runs(self.depth)
        order = np.argsort(fingerprints := self._short_names(anchors))
        offsets = run_offsets(fingerprints[order])
        first_idx = offsets[:-1]
        ids = block.id_at(starts)[order]
        is_shared = np.minimum.reduceat(ids, first_idx) < np.maximum.reduceat(
            ids, first_idx
        )
        fingerprints = fingerprints[order[first_idx]]
        occurrences = self.sightings.records(
            fingerprints >> 32,
            block=block_id,
            tag=fingerprints,
            runs=np.diff(offsets),
            shared=is_shared,
        )
        return self.sightings.send(occurrences, block_id)

    def notify(self, key: tuple, payloads: pa.Table) -> pa.Table:
        """Notify the blocks of this shard's anchors that occur in multiple documents, flagging the hot keys."""
        occurrences = self.sightings.receive(payloads)
        shard_id = key[0].as_py()
        order = np.argsort(occurrences["tag"])
        offsets = run_offsets(occurrences["tag"][order])
        block_counts = np.diff(offsets)
        is_hot = np.repeat(
            Ragged(occurrences["runs"][order], offsets).sums() > self.hot_runs,
            block_counts,
        )
        is_shared = (
            np.repeat(block_counts > 1, block_counts) | occurrences["shared"][order]
        )
        occurrences = occurrences[order[is_shared]]
        notifications = self.notices.records(
            occurrences["block"],
            shard=shard_id,
            tag=occurrences["tag"],
            hot=is_hot[is_shared],
        )
        return self.notices.send(notifications, shard_id)

    def cut_fragments(self, key: tuple, rows: pa.Table, payloads: pa.Table) -> pa.Table:
        """Extract the text fragments for a block's shared anchors and route them to the sort buckets."""
        block = _DocumentBlock(rows)
        block_id = key[0].as_py()
        notifications = self.notices.receive(payloads)
        starts, window_counts, anchors = block.runs(self.depth)
        shared_fingerprints = (
            notifications["shard"].astype(np.uint64) << 32 | notifications["tag"]
        )
        notification_idx = (
            pc.index_in(self._short_names(anchors), pa.array(shared_fingerprints))
            .fill_null(-1)
            .to_numpy()
        )
        candidate_idx = np.flatnonzero(notification_idx >= 0)
        fragments = self._fragments(
            block, block_id, starts[candidate_idx], window_counts[candidate_idx]
        )
        undecided = fragments["fate"] == _UNDECIDED
        fragments["to"][undecided] = (
            anchors[candidate_idx[undecided]] % self.fragments.groups
        )
        is_hot = undecided & notifications["hot"][notification_idx[candidate_idx]]
        outputs = [self.fragments.send(fragments[~is_hot], block_id)]
        hot_fragments = fragments[is_hot]
        for batch in batch_slices(hot_fragments["windows"], _WINDOWS_PER_BATCH):
            starts = concat_ranges(
                hot_fragments["start"][batch], hot_fragments["windows"][batch]
            )
            single_windows = self._fragments(
                block, block_id, starts, np.ones_like(starts)
            )
            undecided = np.flatnonzero(single_windows["fate"] == _UNDECIDED)
            hashes = hash_spans(
                block.texts.values,
                starts[undecided],
                np.full(len(undecided), self.depth),
            )
            single_windows["to"][undecided] = hashes % self.fragments.groups
            outputs.append(self.fragments.send(single_windows, block_id))
        return pa.concat_tables(outputs)

    def sort_bucket(self, key: tuple, payloads: pa.Table) -> pa.Table:
        """Sort a bucket's suffixes and mark the windows that also occur in a document with a smaller id."""
        fragments = self.fragments.receive(payloads)
        decided = fragments[fragments["fate"] != _UNDECIDED]
        fragments = fragments[fragments["fate"] == _UNDECIDED]
        width = fragments.dtype["content"].itemsize
        suffixes = concat_ranges(
            np.arange(len(fragments)) * width, fragments["windows"]
        )
        groups = group_equal_windows(
            np.ascontiguousarray(fragments["content"]).view(np.uint8),
            suffixes,
            self.depth,
        )
        ids = fragments["doc_id"][groups.values // width]
        duplicates = np.sort(
            groups.values[
                ids > np.repeat(np.minimum.reduceat(ids, groups.starts), groups.lengths)
            ]
        )
        offsets = run_offsets(duplicates - np.arange(len(duplicates)))
        fragment_idx, offset_in_fragment = np.divmod(duplicates[offsets[:-1]], width)
        starts = fragments["start"][fragment_idx] + offset_in_fragment
        marks = [
            self.marks.records(
                fragments["block"][fragment_idx],
                start=starts,
                windows=np.diff(offsets),
                fate=_REMOVED,
            ),
            self.marks.records(
                decided["block"],
                **{name: decided[name] for name in ("start", "windows", "fate")},
            ),
        ]
        return self.marks.send(np.concatenate(marks), key[0].as_py())

    def clean(self, rows: pa.Table, payloads: pa.Table) -> pa.Table:
        """Remove the marked windows from a block's documents."""
        block = _DocumentBlock(rows)
        texts = block.texts
        is_removed = self._removed_bytes(
            self.marks.receive(payloads), len(texts.values)
        )
        boundaries = np.union1d(run_offsets(is_removed), texts.offsets)
        span_idx = np.flatnonzero(is_removed[boundaries[:-1]])
        starts = boundaries[span_idx]
        ends = boundaries[span_idx + 1]
        span_offsets = np.searchsorted(starts, texts.offsets)
        doc_starts = np.repeat(texts.starts, np.diff(span_offsets))
        cleaned_texts = texts.where(
            ~_expand_to_char_boundaries(is_removed, texts.values)
        )
        return pa.table(
            {
                "text": cleaned_texts.to_binary().cast(pa.string()),
                "rest": block.rows["rest"],
                "n_bytes": texts.lengths,
                "n_removed": Ragged(ends - starts, span_offsets).sums(),
                "removed_spans": to_list_array(
                    records(start=starts - doc_starts, end=ends - doc_starts),
                    span_offsets,
                ),
                "kept_bytes": texts.where(~is_removed).to_binary().cast(pa.binary()),
            }
        )

    def _short_names(self, anchors: np.ndarray) -> np.ndarray:
        """Fingerprint each anchor as its shard id and a 32-bit tag. Collisions only cause unnecessary sorting."""
        return (anchors >> 32) % self.sightings.groups << 32 | anchors & 0xFFFFFFFF

    def _fragments(
        self,
        block: _DocumentBlock,
        block_id: int,
        starts: np.ndarray,
        window_counts: np.ndarray,
    ) -> np.ndarray:
        """Build a fragment per run of windows. Among identical runs, only the first is undecided and keeps its bytes."""
        width = self.fragments.dtype["content"].itemsize
        content = sliding_window_view(np.pad(block.texts.values, (0, width)), width)[
            starts
        ]
        # Byte 255 never occurs in UTF-8, so runs of different lengths cannot compare equal after padding.
        content[np.arange(width) >= window_counts[:, None] + self.depth - 1] = 255
        inverse_idx = Ragged(
            content.ravel(), np.arange(len(starts) + 1) * width
        ).distinct()[1]
        first_idx = np.unique(inverse_idx, return_index=True)[1][inverse_idx]
        ids = block.id_at(starts)
        is_first = first_idx == np.arange(len(starts))
        content[~is_first] = 0
        return self.fragments.records(
            to=starts // self.depth**2 % self.fragments.groups,
            start=starts,
            windows=window_counts,
            fate=np.select(
                [is_first, ids > ids[first_idx]],
                [_UNDECIDED, _REMOVED],
                starts[first_idx],
            ),
            block=block_id,
            doc_id=ids,
            content=content.view(f"V{width}").ravel(),
        )

    def _removed_bytes(self, marks: np.ndarray, n_bytes: int) -> np.ndarray:
        is_removed = np.zeros(n_bytes, bool)
        removals = marks[marks["fate"] == _REMOVED]
        backrefs = marks[marks["fate"] >= 0]
        for batch in batch_slices(removals["windows"], _WINDOWS_PER_BATCH):
            is_removed[
                concat_ranges(removals["start"][batch], removals["windows"][batch])
            ] = True
        # Resolve twice, because a run may reference a hot run whose individual windows are also back-references.
        for batch in 2 * list(batch_slices(backrefs["windows"], _WINDOWS_PER_BATCH)):
            refs = backrefs[batch]
            is_removed[concat_ranges(refs["start"], refs["windows"])] = is_removed[
                concat_ranges(refs["fate"], refs["windows"])
            ]
        covered = 1
        while step := min(covered, self.depth - covered):
            is_removed[step:] = is_removed[step:] | is_removed[:-step]
            covered += step
        return is_removed


def _expand_to_char_boundaries(is_removed: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Expand the removal mask to cover every byte of each partially removed UTF-8 character."""
    is_removed = is_removed.copy()
    continuation_mask = is_continuation(data[1:])
    while len(
        split_idx := np.flatnonzero(
            continuation_mask & (is_removed[1:] != is_removed[:-1])
        )
    ):
        is_removed[split_idx] = is_removed[split_idx + 1] = True
    return is_removed

"""Harmonic bin packing of tokenized documents into training sequences."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched, chain, count, groupby
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfrank.llm.tasks import (
    BATCH_BYTES,
    quoted_col,
    prepare_workers,
    read_tokenizer,
    split_text_batches,
    sanitized_text_col,
)
from shelfrank.llm.word_encoder import WordEncoder

# Pieces that fit into a sequence more than this many times share a final class, packed next-fit in arrival order.
SIZE_CLASSES = 16

_TOKEN_ID_DTYPE = np.dtype("<u4")
_TOKENS_PER_BATCH = 1 << 20
_PIECE_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in ("sequence_id", "offset", "doc_id", "start", "length", "doc_tokens")
    ]
    + [("ids", pa.binary())]
)


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


def pack_sequences(
    docs: DataFrame,
    tokenizer: str | Path,
    end_id: int,
    capacity: int = 2048,
    max_padding: float = 0.01,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and pack the ids into sequences of at most ``capacity`` tokens.

    Size class k holds pieces with ``capacity / (k + 1) < length <= capacity / k``, and every k pieces of that class
    form a sequence. Partitions are packed independently, so there is no shuffle. A document that is too long, or
    would need padding of more than ``max_padding`` times its length, is first split into pieces that fit their
    classes; ``max_padding=1`` splits only documents that are too long.

    Returns one row per piece: ``sequence_id`` (unique, not consecutive), ``offset`` in the sequence, ``doc_id``,
    ``start`` in the document, ``length``, ``doc_tokens`` and ``ids`` (little-endian uint32).
    Null or empty texts produce only ``end_id``. Rows with null or duplicate ids are packed like any other, and
    equal-length documents are packed in id order. Other columns are ignored, and empty input produces no rows.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    prepare_workers(docs.sparkSession)
    encoder = docs.sparkSession.sparkContext.broadcast(
        WordEncoder(read_tokenizer(tokenizer))
    )

    def iter_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in split_text_batches(batches, 2 * BATCH_BYTES):
            encoded = encoder.value.encode(batch["text"])
            for row, doc_id in enumerate(batch["doc_id"].to_pylist()):
                ids = np.append(encoded.row(row), end_id).astype(_TOKEN_ID_DTYPE)
                start = 0
                for length in piece_lengths(len(ids), capacity, max_padding):
                    yield Piece(
                        doc_id,
                        start,
                        length,
                        len(ids),
                        ids[start : start + length].tobytes(),
                    )
                    start += length

    def pack_partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for partition_id, partition_batches in groupby(
            batches, lambda batch: batch["partition"][0].as_py()
        ):
            indexed_sequences = enumerate(
                pack_harmonic_bins(iter_pieces(partition_batches), capacity),
                partition_id << 32,
            )
            for sequences in batched(
                indexed_sequences, max(1, _TOKENS_PER_BATCH // capacity)
            ):
                rows = chain.from_iterable(
                    _iter_piece_rows(*sequence) for sequence in sequences
                )
                yield pa.record_batch(list(map(list, zip(*rows))), _PIECE_SCHEMA)

    text_df = docs.select(
        quoted_col(id_column).cast("long").alias("doc_id"),
        sanitized_text_col(text_column).alias("text"),
    )
    # Sort for determinism, so that a retried task builds identical sequences.
    sorted_df = text_df.sortWithinPartitions("doc_id", "text").withColumn(
        "partition", F.spark_partition_id()
    )
    return sorted_df.mapInArrow(pack_partitions, from_arrow_schema(_PIECE_SCHEMA))


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Aggregate the output of ``pack_sequences`` into one row per sequence.

    Each row has ``ids`` padded to ``capacity``, and ``piece_lengths`` for masking.
    """
    parts = F.col("parts")
    concatenated = F.aggregate(
        parts["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(
        concatenated,
        capacity * _TOKEN_ID_DTYPE.itemsize,
        F.lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes()),
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("offset", "length", "ids"))).alias(
                "parts"
            )
        )
        .select(
            "sequence_id", padded.alias("ids"), parts["length"].alias("piece_lengths")
        )
    )


def piece_lengths(n_tokens: int, capacity: int, max_padding: float) -> Iterator[int]:
    """Yield the lengths of the pieces to split a document into.

    Splits off the largest possible ``capacity // k`` tokens until the remainder fits its size class within the
    padding budget or is small enough for the final class.
    """
    padding_budget = max_padding * n_tokens
    while True:
        size_class = capacity // n_tokens
        if size_class > SIZE_CLASSES or (
            size_class and capacity // size_class - n_tokens <= padding_budget
        ):
            yield n_tokens
            return
        yield capacity // (size_class + 1)
        n_tokens -= capacity // (size_class + 1)


def pack_harmonic_bins(pieces: Iterable[Piece], capacity: int) -> Iterator[list[Piece]]:
    """Pack pieces using one open bin per size class, then repack the leftovers with first-fit decreasing."""
    open_bins = defaultdict(list)
    small_bin = []
    small_bin_length = 0
    for piece in pieces:
        size_class = capacity // piece.length
        if size_class <= SIZE_CLASSES:
            open_bins[size_class].append(piece)
            if len(open_bins[size_class]) == size_class:
                yield open_bins.pop(size_class)
            continue
        if small_bin_length + piece.length > capacity:
            yield small_bin
            small_bin, small_bin_length = [], 0
        small_bin.append(piece)
        small_bin_length += piece.length
    yield from _first_fit_decreasing(chain(small_bin, *open_bins.values()), capacity)


def _first_fit_decreasing(pieces: Iterable[Piece], capacity: int) -> list[list[Piece]]:
    bins = defaultdict(list)
    bin_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: -piece.length):
        bin_idx = next(
            idx for idx in count() if bin_lengths[idx] + piece.length <= capacity
        )
        bins[bin_idx].append(piece)
        bin_lengths[bin_idx] += piece.length
    return list(bins.values())


def _iter_piece_rows(sequence_id: int, pieces: list[Piece]) -> Iterator[tuple]:
    offset = 0
    for piece in pieces:
        yield sequence_id, offset, *piece
        offset += piece.length

"""Exact token counts for a SentencePiece BPE model, without materializing token lists."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from shelfrank.llm.merging import MERGE_TOMBSTONE, MergeRules
from shelfrank.llm.ragged import CODE_POINTS, Ragged, code_points, records
from shelfrank.llm.tasks import BATCH_BYTES, annotate_documents, read_tokenizer

# SentencePiece represents a space with this character.
SPACE_MARK = "▁"


def count_tokens(
    docs: DataFrame, model: str | Path, text_column: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens``, the number of tokens SentencePiece's ``encode`` would return.

    Each batch's distinct words are stored as ragged arrays. The lowest-rank merge is applied to all words at once
    until no merges remain, and the resulting symbols are counted. No shuffle is required.

    Null and empty texts count as 0, long texts are not truncated, and strings such as ``<s>`` are plain text.
    Rank ties merge the leftmost pair first. Every input row, including duplicates, produces one output row.
    Existing ``n_bytes`` and ``n_tokens`` columns are overwritten.
    """
    counter = docs.sparkSession.sparkContext.broadcast(
        PieceCounter(read_tokenizer(model))
    )

    def count_batch(texts: pa.Array) -> pa.StructArray:
        return records(
            n_bytes=pc.binary_length(texts).cast(pa.int64()),
            n_tokens=counter.value.count(texts),
        )

    return annotate_documents(
        docs, text_column, count_batch, "n_bytes long, n_tokens long", 2 * BATCH_BYTES
    )


class PieceCounter:
    """Token counter for BPE models with byte fallback. Raises ``ValueError`` for unsupported models."""

    def __init__(self, model: bytes) -> None:
        self._model = sp = SentencePieceProcessor(model_proto=model)
        reserved_checks = (sp.is_control, sp.is_unknown, sp.is_byte)
        piece_ids = {
            sp.id_to_piece(i): i
            for i in range(len(sp))
            if not any(check(i) for check in reserved_checks)
        }
        mergeable_chars = sorted(
            {char for piece in piece_ids if len(piece) > 1 for char in piece}
        )
        # IDs from this value up are out of vocabulary: if left unmerged, they fall back to one token per byte.
        self._unknown = len(sp)
        symbol_ids = {
            char: self._unknown + 1 + i for i, char in enumerate(mergeable_chars)
        } | piece_ids
        ranks = np.unique(
            [-sp.get_score(i) for i in range(len(sp))], return_inverse=True
        )[1].tolist()
        self._rules = MergeRules(
            {
                (symbol_ids[piece[:split_at]], symbol_ids[piece[split_at:]]): (
                    ranks[merged_id],
                    merged_id,
                )
                for piece, merged_id in piece_ids.items()
                for split_at in range(1, len(piece))
                if piece[:split_at] in symbol_ids and piece[split_at:] in symbol_ids
            }
        )
        chars = [symbol for symbol in symbol_ids if len(symbol) == 1]
        self._symbol_of = np.full(CODE_POINTS, self._unknown, np.int32)
        self._symbol_of[list(map(ord, chars))] = [symbol_ids[char] for char in chars]
        self._stands_alone = np.ones(CODE_POINTS, bool)
        self._stands_alone[list(map(ord, mergeable_chars))] = False
        self._require_supported(list(piece_ids))

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        normalized = Ragged.of_buffers(
            map(self._model.normalize, texts.cast(pa.large_binary()).to_pylist())
        )
        words = _split_before_spaces(normalized)
        distinct, inverse = words.distinct()
        return Ragged(
            self._count_words(distinct)[inverse],
            np.searchsorted(words.offsets, normalized.offsets),
        ).sums()

    def _count_words(self, words: Ragged) -> np.ndarray:
        chars, byte_offsets = code_points(words)
        # Split before characters that never merge to keep sequences short in scripts without spaces.
        is_boundary = np.append(self._stands_alone[chars.values], True)
        is_boundary[chars.offsets] = True
        merged = self._rules.apply(
            Ragged(self._symbol_of[chars.values], np.flatnonzero(is_boundary))
        )
        byte_lengths = np.diff(byte_offsets, append=len(words.values))
        return Ragged(
            np.where(merged >= self._unknown, byte_lengths, merged != MERGE_TOMBSTONE),
            chars.offsets,
        ).sums()

    def _require_supported(self, pieces: list[str]) -> None:
        samples = [piece.replace(SPACE_MARK, " ") for piece in pieces] + [
            "\U0010ffff\U0010fffe"
        ]
        spans_words = any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in pieces)
        if spans_words or self.count(pa.array(samples)).tolist() != list(
            map(len, self._model.encode(samples))
        ):
            raise ValueError(
                "only BPE models with byte fallback and pieces within one word are supported"
            )


def _split_before_spaces(texts: Ragged) -> Ragged:
    """Split texts into words, each with its leading space marks. No piece crosses these boundaries."""
    data, (first, second, third) = texts.values, SPACE_MARK.encode()
    mark_offsets = np.flatnonzero(
        (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[mark_offsets] = True
    is_boundary[mark_offsets + 3] = False
    is_boundary[texts.offsets] = True
    return Ragged(data, np.flatnonzero(is_boundary))

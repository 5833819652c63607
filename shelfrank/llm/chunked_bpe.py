"""Byte-level BPE encoding and decoding, with a chunk cache to avoid re-encoding text shared between documents."""

import json
import re
from collections import OrderedDict
from collections.abc import Iterator
from hashlib import blake2b
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.merging import MERGE_TOMBSTONE, MergeRules
from shelfrank.llm.pretokens import ByteLevelSplitter, byte_characters
from shelfrank.llm.ragged import (
    GOLDEN_RATIO,
    Ragged,
    sliding_number_view,
    lengths_to_offsets,
    batch_slices,
    concat_ranges,
    records,
)
from shelfrank.llm.tasks import (
    BATCH_BYTES,
    annotate_documents,
    quoted_col,
    prepare_workers,
    read_tokenizer,
)

_PRETOKEN_START_FLAG = 1 << 8
_CACHE_ENTRY_BYTES = 200
_WORD_END = re.compile(rb"[!-~](?=[ \n])")


def encode(
    docs: DataFrame,
    tokenizer_path: str | Path,
    text_column: str = "text",
    chunk_bytes: int = 256,
    cache_bytes: int = 64 << 20,
    with_decoded: bool = False,
) -> DataFrame:
    """Add token ``ids`` that match the tokenizers library's output for the full text with ``add_special_tokens=False``.

    A rolling hash splits texts into content-defined chunks of about ``chunk_bytes``, so a shared passage is chunked
    the same way at any offset. Each worker keeps encoded chunks in its own LRU cache of up to ``cache_bytes``;
    shuffling texts between workers would cost more than it saves. Tokens around each chunk boundary are then
    re-encoded in growing windows until they agree with the tokens on both sides. Neither size affects the ids.

    Null and empty texts produce no ids, and special tokens map to their own ids. Each input row, including duplicates,
    produces one output row; an existing ``ids`` column is replaced. ``with_decoded`` also decodes in the same pass.
    """
    codec = docs.sparkSession.sparkContext.broadcast(
        ChunkCodec(read_tokenizer(tokenizer_path), chunk_bytes, cache_bytes)
    )

    def encode_batch(texts: pa.Array) -> pa.StructArray:
        ids = codec.value.encode(Ragged.of_texts(texts))
        if with_decoded:
            return records(
                ids=ids.to_lists(),
                decoded=pa.array(codec.value.vocabulary.decode(ids), pa.string()),
            )
        return records(ids=ids.to_lists())

    return annotate_documents(
        docs,
        text_column,
        encode_batch,
        "ids array<int>, decoded string" if with_decoded else "ids array<int>",
    )


def decode(
    df: DataFrame, tokenizer_path: str | Path, ids_column: str = "ids"
) -> DataFrame:
    """Decode token ids, including special tokens, and add or replace the ``decoded`` column.

    A null list decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    prepare_workers(df.sparkSession)
    vocabulary = df.sparkSession.sparkContext.broadcast(
        Vocabulary(read_tokenizer(tokenizer_path))
    )

    @F.arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in map(Ragged.of_lists, batches):
            for batch_slice in batch_slices(ids.lengths, BATCH_BYTES // 4):
                yield pa.array(
                    vocabulary.value.decode(ids.slice(batch_slice)), pa.string()
                )

    return df.withColumn(
        "decoded", decode_batches(quoted_col(ids_column).cast("array<long>"))
    )


class Vocabulary:
    """Maps the token ids of a ``tokenizer.json`` file to bytes. Only plain byte-level BPE is supported."""

    def __init__(self, tokenizer_json: bytes) -> None:
        config = json.loads(tokenizer_json)
        _require_byte_level(config)
        char_to_byte = {
            ord(character): byte for byte, character in enumerate(byte_characters())
        }
        tokens = {
            i: token.translate(char_to_byte).encode("latin-1")
            for token, i in config["model"]["vocab"].items()
        }
        self.added = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        byte_to_id = {token[0]: i for i, token in tokens.items() if len(token) == 1}
        self.byte_ids = np.array([byte_to_id[byte] for byte in range(256)], np.int32)
        tokens |= {i: token for token, i in self.added.items()}
        self.tokens = Ragged.of_buffers(
            tokens.get(i, b"") for i in range(max(tokens) + 1)
        )

    def decode(self, ids: Ragged) -> list[str]:
        """Decode each row of token ids to a string."""
        valid_ids = ids.where((ids.values >= 0) & (ids.values < len(self.tokens)))
        tokens = self.tokens.take(valid_ids.values.astype(np.int64))
        texts = Ragged(tokens.values, tokens.offsets[valid_ids.offsets])
        return [text.decode(errors="replace") for text in texts.to_binary().to_pylist()]


class ChunkCodec:
    """Encodes batches of texts. Each Python worker has one instance, so all of its tasks share the cache."""

    def __init__(
        self, tokenizer_json: bytes, chunk_bytes: int, cache_bytes: int
    ) -> None:
        self.vocabulary = Vocabulary(tokenizer_json)
        self._rules = MergeRules.of_model(json.loads(tokenizer_json)["model"])
        longest_first = sorted(self.vocabulary.added, key=len, reverse=True)
        self._added = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self._splitter = ByteLevelSplitter()
        self._chunk_bytes = chunk_bytes
        self._free_bytes = cache_bytes
        self._cache = OrderedDict()
        self.chunks_seen = self.chunks_encoded = 0

    def encode(self, texts: Ragged) -> Ragged:
        """Return the token ids of each text."""
        content = texts.values.tobytes()
        added_matches = [
            match
            for span in pairwise(texts.offsets.tolist())
            for match in self._added.finditer(content, *span)
        ]
        boundaries = [offset for match in added_matches for offset in match.span()]
        # Split very long texts at word boundaries so they can be processed in batches.
        word_ends = (
            _WORD_END.search(content, start)
            for start in range(BATCH_BYTES, len(content), BATCH_BYTES)
        )
        boundaries += [match.end() for match in word_ends if match]
        segments = Ragged(
            texts.values, np.union1d(texts.offsets, np.array(boundaries, np.int64))
        )
        ids_by_offset = np.full(len(content), MERGE_TOMBSTONE, np.int32)
        for batch_slice in batch_slices(segments.lengths, BATCH_BYTES):
            self._place_tokens(
                segments.slice(batch_slice),
                Ragged(ids_by_offset, segments.offsets).slice(batch_slice).values,
            )
        for match in added_matches:
            ids_by_offset[match.start() : match.end()] = MERGE_TOMBSTONE
            ids_by_offset[match.start()] = self.vocabulary.added[match[0]]
        return Ragged(ids_by_offset, texts.offsets).where(
            ids_by_offset != MERGE_TOMBSTONE
        )

    def _place_tokens(self, segments: Ragged, ids_by_offset: np.ndarray) -> None:
        """Encode independent segments and write each token id at the offset of its first byte."""
        is_pretoken_start = self._splitter.starts(segments)
        # Chunks can share a cache entry only if their pre-token boundaries also match, so flag these in the symbols.
        symbols = segments.values | is_pretoken_start[:-1] * np.uint16(
            _PRETOKEN_START_FLAG
        )
        boundaries = np.union1d(segments.offsets, self._content_cuts(segments.values))
        ids = self._encode_chunks(Ragged(symbols, boundaries))
        ids_by_offset[lengths_to_offsets(self.vocabulary.tokens.lengths[ids])[:-1]] = (
            ids
        )
        self._repair_joins(symbols, is_pretoken_start, ids_by_offset, boundaries)

    def _content_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return offsets where the eight-byte rolling hash is small, skipping any too close to the previous candidate."""
        candidates = np.flatnonzero(
            sliding_number_view(data) * GOLDEN_RATIO <= (2**64 - 1) // self._chunk_bytes
        )
        return candidates[
            np.diff(candidates, prepend=-self._chunk_bytes) > self._chunk_bytes // 16
        ]

    def _encode_chunks(self, chunks: Ragged) -> np.ndarray:
        """Encode each chunk independently, using the cache, and return the concatenated token ids."""
        keys = [
            blake2b(chunk, digest_size=16).digest()
            for chunk in chunks.to_binary().to_pylist()
        ]
        cache_misses = {
            key: row for row, key in enumerate(keys) if key not in self._cache
        }
        encoded = self._encode_spans(
            chunks.take(np.fromiter(cache_misses.values(), np.int64))
        )
        for key, ids in zip(cache_misses, encoded.to_binary().to_pylist(), strict=True):
            self._cache[key] = ids
            self._free_bytes -= len(ids) + _CACHE_ENTRY_BYTES
        for key in keys:
            self._cache.move_to_end(key)
        all_ids = np.frombuffer(b"".join(map(self._cache.get, keys)), np.int32)
        while self._free_bytes < 0:
            self._free_bytes += (
                len(self._cache.popitem(last=False)[1]) + _CACHE_ENTRY_BYTES
            )
        self.chunks_seen += len(keys)
        self.chunks_encoded += len(cache_misses)
        return all_ids

    def _encode_spans(self, spans: Ragged) -> Ragged:
        """Return the token ids of each span of symbols."""
        is_boundary = np.append(spans.values >= _PRETOKEN_START_FLAG, True)
        is_boundary[spans.offsets] = True
        pretokens = Ragged(spans.values.astype(np.uint8), np.flatnonzero(is_boundary))
        distinct, inverse = pretokens.distinct()
        merged = self._rules.apply(
            Ragged(self.vocabulary.byte_ids[distinct.values], distinct.offsets)
        )
        ids = (
            Ragged(merged, distinct.offsets)
            .where(merged != MERGE_TOMBSTONE)
            .take(inverse)
        )
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(pretokens.offsets, spans.offsets)]
        )

    def _repair_joins(
        self,
        symbols: np.ndarray,
        is_pretoken_start: np.ndarray,
        ids_by_offset: np.ndarray,
        boundaries: np.ndarray,
    ) -> None:
        """Re-encode around chunk boundaries that fall inside pre-tokens, updating ``ids_by_offset`` in place.

        A token sequence is the correct encoding of its text if and only if every adjacent pair is. A re-encoded window
        is therefore valid if its first and last tokens are unchanged. A changed edge becomes a new boundary to repair.
        """
        pretoken_offsets = np.flatnonzero(is_pretoken_start)
        radius = 2
        while len(boundaries := boundaries[~is_pretoken_start[boundaries]]):
            token_offsets = np.flatnonzero(
                np.append(ids_by_offset != MERGE_TOMBSTONE, True)
            )
            token_index = np.searchsorted(token_offsets, boundaries)
            pretoken_index = np.searchsorted(pretoken_offsets, boundaries)
            starts = np.maximum(
                token_offsets.take(token_index - radius, mode="clip"),
                pretoken_offsets[pretoken_index - 1],
            )
            ends = np.minimum(
                token_offsets.take(token_index + radius, mode="clip"),
                pretoken_offsets[pretoken_index],
            )
            has_gap = starts[1:] > ends[:-1]
            starts = starts[np.append(True, has_gap)]
            ends = ends[np.append(has_gap, True)]
            first_ids = ids_by_offset[starts]
            last_ids = ids_by_offset[
                token_offsets[np.searchsorted(token_offsets, ends) - 1]
            ]
            positions = concat_ranges(starts, ends - starts)
            ids = self._encode_spans(
                Ragged(symbols[positions], lengths_to_offsets(ends - starts))
            )
            ids_by_offset[positions] = MERGE_TOMBSTONE
            ids_by_offset[
                positions[
                    lengths_to_offsets(self.vocabulary.tokens.lengths[ids.values])[:-1]
                ]
            ] = ids.values
            boundaries = np.union1d(
                starts[ids.values[ids.starts] != first_ids],
                ends[ids.values[ids.offsets[1:] - 1] != last_ids],
            )
            radius *= 4


def _require_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token.get(option)
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type", "BPE") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "only byte-level BPE without a normaliser, prefix space or word affixes is supported"
        )

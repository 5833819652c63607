"""Token ID encoding for any ``tokenizer.json`` file, several times faster if the tokenizer discards whitespace."""

import json
import re
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from shelfrank.llm.merging import MERGE_TOMBSTONE, MergeRules
from shelfrank.llm.pretokens import byte_characters
from shelfrank.llm.ragged import Ragged, lengths_to_offsets

WORD_CACHE_SIZE = 400_000

# Printable Latin characters, which behave the same across Unicode versions and regex engines.
_LATIN = "!-~\xa1-ɏ"


class WordEncoder:
    """Encoder with a per-worker word cache. Falls back to encoding whole texts if whitespace is significant."""

    def __init__(self, tokenizer_json: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        sample = " One  word,\tanother\r\nword's\v1\f2 "
        self._by_words = b"".join(
            map(self._ask_library, sample.split())
        ) == self._ask_library(sample)
        self._word_bpe = _WordBpe.if_described_by(json.loads(tokenizer_json))
        self._known = {}

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token IDs of each text, without adding special tokens."""
        if not self._by_words:
            return Ragged.of_buffers(
                map(self._ask_library, texts.to_pylist()), np.int32
            )
        word_lists = pc.ascii_split_whitespace(texts)
        occurrences = word_lists.flatten().dictionary_encode()
        words = occurrences.dictionary.to_numpy(zero_copy_only=False).tolist()
        cached = list(map(self._known.get, words))
        new_entries = self._encode_words(
            [word for word, ids in zip(words, cached, strict=True) if ids is None]
        )
        encoded = [
            new_entries[word] if ids is None else ids
            for word, ids in zip(words, cached, strict=True)
        ]
        # Frequent words appear early, so nothing is evicted once the cache is full.
        self._known.update(
            islice(new_entries.items(), WORD_CACHE_SIZE - len(self._known))
        )
        ids = Ragged.of_buffers(encoded, np.int32).take(occurrences.indices.to_numpy())
        return Ragged(
            ids.values,
            ids.offsets[
                lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
            ],
        )

    def _encode_words(self, words: list[str]) -> dict[str, bytes]:
        encoded = {}
        if self._word_bpe and (
            plain_words := list(filter(self._word_bpe.is_plain, words))
        ):
            normalized = self._tokenizer.normalizer.normalize_str(
                " ".join(plain_words)
            ).split(" ")
            encoded = dict(
                zip(
                    plain_words,
                    self._word_bpe.encode(normalized).to_binary().to_pylist(),
                    strict=True,
                )
            )
        return encoded | {
            word: self._ask_library(word) for word in words if word not in encoded
        }

    def _ask_library(self, text: str) -> bytes:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, np.int32
        ).tobytes()


class _WordBpe:
    """Byte-level BPE with regex pre-tokenization and an end-of-word suffix on each pre-token's last symbol."""

    def __init__(self, pattern: str, model: dict, added_tokens: list[dict]) -> None:
        self._split = regex.compile(pattern)
        self._rules = MergeRules.of_model(model)
        self._inner, self._last = (
            np.array(
                [model["vocab"][char + suffix] for char in byte_characters()], np.int32
            )
            for suffix in ("", model["end_of_word_suffix"])
        )
        no_added_token = "".join(
            f"(?!.*{re.escape(token['content'])})" for token in added_tokens
        )
        self.is_plain = re.compile(f"(?i:{no_added_token})[{_LATIN}]+").fullmatch

    @classmethod
    def if_described_by(cls, config: dict) -> "_WordBpe | None":
        match config:
            case {
                "normalizer": dict(),
                "pre_tokenizer": {
                    "pretokenizers": [
                        {
                            "type": "Split",
                            "pattern": {"Regex": pattern},
                            "behavior": "Removed",
                            "invert": True,
                        },
                        {
                            "type": "ByteLevel",
                            "add_prefix_space": False,
                            "use_regex": False,
                        },
                    ]
                },
                "model": {
                    "type": "BPE",
                    "dropout": None,
                    "continuing_subword_prefix": None | "",
                    "end_of_word_suffix": str(),
                    "ignore_merges": False,
                },
            }:
                return cls(pattern, config["model"], config["added_tokens"])
        return None

    def encode(self, words: list[str]) -> Ragged:
        parts = list(map(self._split.findall, words))
        pretokens = Ragged.of_texts(
            pa.array(list(chain.from_iterable(parts)), pa.string())
        )
        symbol_ids = self._inner[pretokens.values]
        last_indices = pretokens.offsets[1:] - 1
        symbol_ids[last_indices] = self._last[pretokens.values[last_indices]]
        merged = self._rules.apply(Ragged(symbol_ids, pretokens.offsets))
        return Ragged(
            merged, pretokens.offsets[lengths_to_offsets(list(map(len, parts)))]
        ).where(merged != MERGE_TOMBSTONE)

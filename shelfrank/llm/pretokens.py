"""Vectorized pre-tokenization of text batches for byte-level BPE tokenizers."""

from itertools import count

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from shelfrank.llm.ragged import CODE_POINTS, Ragged, code_points

# Suffixes that form a pre-token together with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_UNSEEN, _LETTER, _NUMBER, _SYMBOL, _BLANK = range(5)


def byte_characters() -> list[str]:
    """Map each byte to its vocabulary character: itself if printable, else the next unused code point from 256."""
    alphabet = set(ByteLevel.alphabet())
    fallback_chars = map(chr, count(256))
    return [
        chr(byte) if chr(byte) in alphabet else next(fallback_chars)
        for byte in range(256)
    ]


class ByteLevelSplitter:
    """Splits text into runs of letters, numbers or symbols (each with an optional leading space) and whitespace."""

    def __init__(self) -> None:
        self._kinds = np.full(CODE_POINTS, _UNSEEN, np.uint8)

    def starts(self, texts: Ragged) -> np.ndarray:
        """Return a mask of the bytes that start a pre-token, with a trailing True to mark the end."""
        characters, byte_offsets = code_points(texts)
        char_codes = characters.values
        categories = self._kinds_of(char_codes)
        is_text_start = np.zeros(len(char_codes) + 1, bool)
        is_text_start[characters.offsets] = True
        is_token_start = is_text_start.copy()
        is_token_start[1:-1] |= (categories[1:] != categories[:-1]) & (
            char_codes[:-1] != ord(" ")
        )
        is_token_start[:-2] |= (
            (categories[:-1] == _BLANK)
            & (categories[1:] != _BLANK)
            & ~is_text_start[1:-1]
        )
        apostrophes = np.flatnonzero((char_codes == ord("'")) & is_token_start[:-1])
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for step, letter in enumerate(suffix, 1):
                matches = matches[~is_text_start[matches + step]]
                matches = matches[char_codes[matches + step] == ord(letter)]
            is_token_start[matches + 1] = False
            is_token_start[matches + 1 + len(suffix)] = True
        start_mask = np.zeros(len(texts.values) + 1, bool)
        start_mask[byte_offsets], start_mask[-1] = is_token_start[:-1], True
        return start_mask

    def _kinds_of(self, char_codes: np.ndarray) -> np.ndarray:
        """Return the category of each code point.

        Uncached characters are classified by the tokenizers library, whose Unicode version may differ from Python's.
        """
        categories = self._kinds[char_codes]
        uncached = np.unique(char_codes[categories == _UNSEEN])
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        examples = {_LETTER: "a", _NUMBER: "1", _SYMBOL: "!"}
        for char_code in uncached:
            matches = (
                category
                for category, example in examples.items()
                if len(pre_tokenize(example + chr(char_code))) == 1
            )
            self._kinds[char_code] = next(matches, _BLANK)
        return self._kinds[char_codes] if len(uncached) else categories

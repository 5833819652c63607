"""Ragged arrays: variable-length rows stored in flat NumPy arrays for vectorised batch processing."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CODE_POINTS = 0x110000
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Ragged:
    """Ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. Every value belongs to a row."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array) -> Self:
        """Build rows of bytes from an Arrow string or binary array, which must not contain nulls."""
        texts = texts.cast(pa.large_binary())
        if not len(texts):
            return cls.of_buffers([])
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.Array) -> Self:
        """Build rows from a numeric Arrow list array. Null lists become empty rows."""
        lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls(
            lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)
        )

    @classmethod
    def of_buffers(cls, buffers: Iterable[bytes], dtype: type = np.uint8) -> Self:
        """Build one row from each buffer."""
        buffers = list(buffers)
        sizes = np.fromiter(map(len, buffers), np.int64, len(buffers))
        return cls(
            np.frombuffer(b"".join(buffers), dtype),
            lengths_to_offsets(sizes // np.dtype(dtype).itemsize),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def starts(self) -> np.ndarray:
        """The start offset of each row."""
        return self.offsets[:-1]

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def row(self, index: int) -> np.ndarray:
        """Return the values of one row."""
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order."""
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        return Ragged(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def slice(self, rows: slice) -> "Ragged":
        """Return a contiguous range of rows without copying the values."""
        offsets = self.offsets[rows.start : rows.stop + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def sums(self) -> np.ndarray:
        """Return the integer sum of each row."""
        return np.diff(lengths_to_offsets(self.values)[self.offsets])

    def distinct(self) -> tuple["Ragged", np.ndarray]:
        """Return the unique rows in order of first appearance, and each original row's index into them."""
        encoded = self.to_binary().dictionary_encode()
        dictionary = Ragged.of_texts(encoded.dictionary)
        unique_rows = Ragged(
            dictionary.values.view(self.values.dtype),
            dictionary.offsets // self.values.itemsize,
        )
        return unique_rows, encoded.indices.to_numpy()

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding each row's raw bytes."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values.view(np.uint8)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array."""
        return to_list_array(pa.array(self.values), self.offsets)


def to_list_array(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from ``values`` and ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def records(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from named field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading 0."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end offset of the last run."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def batch_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive items whose sizes sum to at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def sliding_number_view(data: np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """Return the ``dtype`` value starting at each byte offset of ``data``, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(np.dtype(dtype).itemsize, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=(1,))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def is_continuation(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the UTF-8 continuation bytes."""
    return (data & 0xC0) == 0x80


def code_points(texts: Ragged) -> tuple[Ragged, np.ndarray]:
    """Decode UTF-8 rows and return their code points with the byte offset of each."""
    byte_offsets = np.flatnonzero(~is_continuation(texts.values))
    decoded = np.frombuffer(texts.values.tobytes().decode().encode("utf-32-le"), "<u4")
    return Ragged(decoded, np.searchsorted(byte_offsets, texts.offsets)), byte_offsets


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, one 8-byte word at a time. Spans must be non-empty."""
    n_words = (lengths + 7) // 8
    word_offsets = concat_ranges(0, n_words) * 8
    excess_bytes = np.maximum(word_offsets + 8 - np.repeat(lengths, n_words), 0).astype(
        np.uint64
    )
    words = sliding_number_view(data)[np.repeat(starts, n_words) + word_offsets] << (
        excess_bytes * 8
    )
    hashes = splitmix64(splitmix64(words) + word_offsets.astype(np.uint64))
    return (
        np.add.reduceat(hashes, lengths_to_offsets(n_words)[:-1])
        + lengths.astype(np.uint64) * GOLDEN_RATIO
    )

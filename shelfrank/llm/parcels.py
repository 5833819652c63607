"""Shuffle large numbers of tiny records by batching them into one compressed row per task and destination group.

The overhead of a Spark row is several times the size of such a record. Records are numpy structured arrays whose
``to`` field holds the destination group id.
"""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from shelfrank.llm.ragged import run_offsets

PAYLOAD_SCHEMA = "address long, parcel binary"
FAN_OUT = 4096


def serialize_records(records: np.ndarray, shuffle_keys: np.ndarray) -> pa.Table:
    """Serialize records into one compressed payload per shuffle key. The layout is columnar for better compression."""
    order = np.argsort(shuffle_keys, kind="stable")
    offsets = run_offsets(shuffle_keys[order])
    compressor = zstandard.ZstdCompressor(level=1)
    fields = [records[name][order] for name in records.dtype.names]
    payloads = [
        compressor.compress(b"".join(field[start:stop].tobytes() for field in fields))
        for start, stop in pairwise(offsets.tolist())
    ]
    return pa.table(
        {
            "address": shuffle_keys[order[offsets[:-1]]].astype(np.int64),
            "parcel": pa.array(payloads, "binary"),
        }
    )


def deserialize_records(payloads: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Decompress all payloads into a single structured array."""
    frames = payloads["parcel"].to_pylist()
    records = np.empty(
        sum(map(zstandard.frame_content_size, frames)) // dtype.itemsize, dtype
    )
    fields = [records[name] for name in dtype.names]
    row_offset = 0
    for content in map(zstandard.ZstdDecompressor().decompress, frames):
        count = len(content) // dtype.itemsize
        byte_offset = 0
        for field in fields:
            field[row_offset : row_offset + count] = np.frombuffer(
                content, field.dtype, count, byte_offset
            )
            byte_offset += count * field.itemsize
        row_offset += count
    return records


class ShuffleRoute:
    """Routes records of one dtype to ``n_groups`` destination groups.

    With very many groups, each payload would hold too few records. A sender therefore writes at most ``fan_out``
    payloads, keyed by the leading base-``fan_out`` digit of ``to``, and each further digit adds one shuffle.
    """

    def __init__(self, dtype: np.dtype, n_groups: int, fan_out: int = FAN_OUT) -> None:
        self.dtype = dtype
        self.groups = n_groups
        self._strides = [1]
        while self._strides[0] * fan_out < n_groups:
            self._strides.insert(0, self._strides[0] * fan_out)

    def records(self, to: np.ndarray, **fields: np.ndarray | int) -> np.ndarray:
        """Build records from the given fields. Unspecified fields default to zero."""
        records = np.zeros(len(to), self.dtype)
        for name, values in (fields | {"to": to}).items():
            records[name] = values
        return records

    def send(self, records: np.ndarray, sender_id: int) -> pa.Table:
        """Serialize a task's records into payload rows for the first shuffle."""
        return _serialize_for_routing(records, sender_id, self._strides[0])

    def deliver(self, payload_df: DataFrame) -> DataFrame:
        """Reshuffle payload rows until their ``address`` is the destination group."""
        for stride in self._strides[1:]:
            payload_df = payload_df.groupBy("address").applyInArrow(
                self._relay(stride), PAYLOAD_SCHEMA
            )
        return payload_df

    def receive(self, payloads: pa.Table) -> np.ndarray:
        """Deserialize a group's payload rows into records."""
        return deserialize_records(payloads, self.dtype)

    def _relay(self, stride: int) -> Callable[[tuple, pa.Table], pa.Table]:
        return lambda key, payloads: _serialize_for_routing(
            self.receive(payloads), key[0].as_py(), stride
        )


def _serialize_for_routing(
    records: np.ndarray, sender_id: int, stride: int
) -> pa.Table:
    return serialize_records(
        records, records["to"] // stride * stride + sender_id % stride
    )

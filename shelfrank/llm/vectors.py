"""Validation and conversion of embedding columns for the vector operators."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfrank.llm.ragged import Ragged, concat_ranges


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-null and all its elements are finite. Spark orders NaN above infinity."""
    return F.coalesce(F.forall(vector, lambda x: F.abs(x) < float("inf")), F.lit(False))


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Stack vectors as matrix rows, truncated or zero-padded to ``width`` (default: the longest vector's length)."""
    rows = Ragged.of_lists(
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    width = int(rows.lengths.max(initial=0)) if width is None else width
    if (rows.lengths == width).all():
        return rows.values.reshape(len(rows), width)
    matrix = np.zeros((len(rows), width), rows.values.dtype)
    lengths = np.minimum(rows.lengths, width)
    matrix[np.arange(width) < lengths[:, None]] = rows.values[
        concat_ranges(rows.starts, lengths)
    ]
    return matrix

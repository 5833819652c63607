"""Fixed-size training samples that are deterministic regardless of partitioning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Extra rows on top of 2x oversampling, so that even a tiny sample is very unlikely to fall short.
_OVERSAMPLE_ROWS = 64


def bottom_k_sample(df: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` rows with the lowest ``lot``, in ascending order. ``lot`` must hold distinct 64-bit hashes.

    A plain limit would collect ``k`` rows from every partition onto one node. Because the hashes are uniform, the
    row count gives a threshold that prefilters to about ``2 * k`` rows without a shuffle. ``df`` is read twice.
    """
    hash_range = (2 * k + _OVERSAMPLE_ROWS) * 2**64 // max(df.count(), 1)
    return (
        df.where(F.col("lot") <= min(hash_range - 2**63, 2**63 - 1))
        .orderBy("lot")
        .limit(k)
    )

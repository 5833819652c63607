"""Window specifications."""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def partition_window(*keys: Column | str) -> WindowSpec:
    """Return an equivalent of ``Window.partitionBy(*keys)`` that is cheaper to sort.

    Spark falls back to full row comparison whenever the 8-byte prefix of the first sort key ties, as it does
    within one date or one large advertiser. Leading with a hash of all keys lets the prefix resolve those comparisons.
    """
    return Window.partitionBy(F.xxhash64(*keys), *keys)

"""Null checks."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(columns: Sequence[str]) -> Column:
    """Check that all given columns are non-null. Unlike ``dropna``, this predicate is pushed down to the file scan."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))

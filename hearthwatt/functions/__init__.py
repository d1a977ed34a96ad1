"""Column expressions that use only Spark built-in functions and work in both batch and streaming queries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def column(value: ColumnLike) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def first_matching_reason(**reasons: Column) -> Column:
    """Return the name of the first true condition, or null if none match."""
    return F.coalesce(*(F.when(condition, name) for name, condition in reasons.items()))

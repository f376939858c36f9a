"""Money arithmetic: exact decimal sums, rounded once at the end."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SUM_TYPE = "decimal(38,2)"


def exact_sum(col: Column | str) -> Column:
    """Decimal sum with room for any number of rows."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c).cast(SUM_TYPE)


def whole(col: Column | str) -> Column:
    """Round half away from zero to a whole number (50.50 gives 51, -2.50 gives -3)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c, 0).cast("bigint")

"""String statistics: shortest and longest value, ties to the lexically smallest.

Lengths count characters; text compares by Unicode code points, which is
Spark's binary UTF-8 order.  Nulls are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def shortest(c) -> Column:
    """Aggregate: the value of least length, ties to the lexically smallest."""
    c = _col(c)
    return F.min(F.when(c.isNotNull(), F.struct(F.length(c).alias("n"), c.alias("v")))).getField("v")


def longest(c) -> Column:
    """Aggregate: the value of greatest length, ties to the lexically smallest."""
    c = _col(c)
    return F.min(F.when(c.isNotNull(), F.struct((-F.length(c)).alias("n"), c.alias("v")))).getField("v")

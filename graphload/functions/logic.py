"""Three-valued predicate helpers.

Graph filters follow SQL logic: a comparison with a null operand is unknown
and a row passes only when the predicate is true.  Spark orders NaN above
every number and makes `NaN = NaN` true, so numeric operands go through
`num()`, which turns NaN into null before comparing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def num(c) -> Column:
    """A double with NaN read as null, so comparisons on it are unknown."""
    c = _col(c)
    return F.nanvl(c.cast("double"), F.lit(None).cast("double"))


def is_true(p: Column) -> Column:
    """True only where p is true (false for false and unknown)."""
    return F.coalesce(p, F.lit(False))


def is_false(p: Column) -> Column:
    """True only where p is false (not unknown)."""
    return F.coalesce(~p, F.lit(False))


def count_true(p: Column) -> Column:
    return F.count_if(is_true(p))


def count_false(p: Column) -> Column:
    return F.count_if(is_false(p))


_OPS = {">": "__gt__", ">=": "__ge__", "<": "__lt__", "<=": "__le__", "==": "__eq__"}


def num_filter(c, op: str, value) -> Column:
    """A numeric comparison for use as a whole filter condition.

    Keeps the same rows as `is_true(num(c) <op> value)`: unknown and false
    both drop a row, so NaN only needs excluding.  Unlike that form, the
    plain comparison reaches the Parquet scan as a pushed filter.
    """
    c = _col(c)
    return getattr(c, _OPS[op])(value) & ~F.isnan(c)

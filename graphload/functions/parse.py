"""Strict text-to-type conversion as JVM-side Column expressions.

Each `parse_*` returns the converted value, or null when the text does not
convert; `*_fails` tells a failed conversion (non-null text, null result) from
a null input.  Spark's own `try_cast` is too lenient for a typed load (it
accepts `'2024'` as a date and `' 12.0'` as a number), so every rule is a
regular-expression shape check followed by the cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Blanks allowed around a field: space and tab.
_B = "[ \\t]*"
# Integer: optional sign and decimal digits.
INTEGER_PATTERN = f"^{_B}[+-]?[0-9]+{_B}\\z"
# Date written exactly yyyy-MM-dd.
DATE_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z"
# Float: decimal or exponent notation, or NaN.
FLOAT_PATTERN = f"^{_B}[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|[Nn][Aa][Nn]){_B}\\z"
# Plain decimal: digits with an optional fraction, no exponent.
DECIMAL_PATTERN = f"^{_B}[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+){_B}\\z"

# DECIMAL(10,2) holds absolute values below 10^8.
DECIMAL_10_2_LIMIT = 100_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int64(c) -> Column:
    """Optional sign and decimal digits with optional blanks, fitting 64 bits; else null."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), F.trim(c, F.lit(" \t")).try_cast("bigint"))


def parse_date(c) -> Column:
    """A valid calendar date written exactly yyyy-MM-dd; else null."""
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def parse_float(c, allow_nan: bool = True) -> Column:
    """Decimal or exponent notation, optionally NaN, finite otherwise; else null."""
    c = _col(c)
    text = F.trim(c, F.lit(" \t"))
    value = F.when(c.rlike(FLOAT_PATTERN), text.try_cast("double"))
    finite_or_nan = F.when(F.isnan(value), F.lit(allow_nan)).otherwise(
        (value != float("inf")) & (value != float("-inf"))
    )
    return F.when(finite_or_nan, value)


def parse_decimal_10_2(c) -> Column:
    """Plain decimal rounded half away from zero to two places, |x| < 10^8; else null."""
    c = _col(c)
    # Places after the third never decide how a number rounds, so they are cut, not rounded first.
    cut = F.regexp_replace(F.trim(c, F.lit(" \t")), "([.][0-9]{3})[0-9]+", "$1")
    rounded = F.round(F.when(c.rlike(DECIMAL_PATTERN), cut.try_cast("decimal(38,3)")), 2)
    return F.when(F.abs(rounded) < F.lit(DECIMAL_10_2_LIMIT), rounded.cast("decimal(10,2)"))


def fails(raw, parsed: Column) -> Column:
    """True where a non-null input did not convert."""
    return _col(raw).isNotNull() & parsed.isNull()


def id_text(c) -> Column:
    """Integer id as plain decimal text; null stays null."""
    return _col(c).cast("string")


def date_text(c) -> Column:
    """Date as yyyy-MM-dd text; null stays null."""
    return F.date_format(_col(c), "yyyy-MM-dd")

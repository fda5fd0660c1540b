"""Number grammar and IEEE helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent. Spark's string-to-double cast alone would also
# accept 'NaN', 'Infinity', hex floats and a trailing 'd' or 'f'.
NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
# "\\z" is the very end; "$" would also match before a final line break.
DECIMAL_PATTERN = rf"^{NUMBER}\z"

_INF = float("inf")


def is_finite(x: Column) -> Column:
    """True when x is a non-null, non-NaN, non-infinite double."""
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(_INF))


def finite_or_null(x: Column) -> Column:
    """x when finite, else null."""
    return F.when(is_finite(x), x)


def parse_decimal(token: Column) -> Column:
    """The nearest double to a plain decimal token; null for anything else.

    Tokens are matched as written (no trimming); an overflow to infinity
    also gives null.
    """
    return finite_or_null(F.when(token.rlike(DECIMAL_PATTERN), token.cast("double")))


def all_finite(values: Column) -> Column:
    """True when an array of doubles parsed from plain decimals holds no
    infinity (the only non-finite value such a parse can give, on
    overflow). Uses array_min/array_max, which stay in generated code."""
    return (F.array_max(values) < F.lit(_INF)) & (F.array_min(values) > F.lit(-_INF))


def as_float32(x: Column) -> Column:
    """Round a double to the nearest 32-bit float and widen it back.

    Spark evaluates float arithmetic in doubles; rounding each basic
    operation's double result to float gives the same value as native 32-bit
    arithmetic, since a double carries more than twice a float's precision.
    """
    return x.cast("float").cast("double")

"""Checks and casts for numbers delivered as text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional minus, digits, optional point followed by digits: no exponent, no separators, no blanks.
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"
# Optional minus and digits.
INTEGER_PATTERN = r"^-?[0-9]+$"
# Reader-style inference: optional sign and digits for integers; digits with at most one point, an
# optional sign and an optional exponent for doubles.
INFER_INTEGER_PATTERN = r"^[+-]?[0-9]+$"
INFER_DOUBLE_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def is_decimal_text(c) -> Column:
    return _col(c).rlike(DECIMAL_PATTERN)


def is_integer_text(c) -> Column:
    """Integer text that also fits a 64-bit integer."""
    c = _col(c)
    return c.rlike(INTEGER_PATTERN) & c.try_cast("bigint").isNotNull()


def decimal_or_null(c) -> Column:
    c = _col(c)
    return F.when(is_decimal_text(c), c.cast("double"))


def cast_numeric(c, strict: bool = False) -> Column:
    """Text to double: with ``strict`` a bad value fails the job, otherwise it becomes null."""
    c = _col(c)
    return c.cast("double") if strict else c.try_cast("double")

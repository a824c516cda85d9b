"""Null tokens: text values that the feed uses to mean "missing"."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts read as missing once trimmed of spaces (the empty string included), as a CSV reader with
# the usual NA list does.
NULL_TOKENS = ("", "nan", "NaN", "NA", "N/A", "NULL", "null", "None")


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def is_null_token(c) -> Column:
    """True when the value is null or, trimmed of spaces, one of NULL_TOKENS."""
    c = _col(c)
    return c.isNull() | F.trim(c).isin(*NULL_TOKENS)


def null_tokens_to_null(c, tokens=NULL_TOKENS) -> Column:
    """The value, or null when it is a null token. The text itself is left untrimmed."""
    c = _col(c)
    return F.when(~F.trim(c).isin(*tokens), c)


def empty_to_null(c) -> Column:
    """Null only for the empty string: the job-graph reader keeps tokens such as ``nan`` as text."""
    c = _col(c)
    return F.when(c != F.lit(""), c)

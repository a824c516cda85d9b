"""Bitmaps of fixed size that say which hashes may be in a table.

A hash that was marked is always found; others share a mark with one by chance. So a bitmap can keep rows
out of a shuffle, while exact work behind it decides.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A bitmap has 2 ** MARK_BITS bits, 8 MB.
MARK_BITS = 26


def mark(hashes: DataFrame) -> np.ndarray:
    """The bitmap of a table's column `hash`, by the first bits of each."""
    place = F.shiftrightunsigned("hash", 64 - MARK_BITS).alias("place")
    bits = F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("bits")
    found = hashes.select(place).groupBy(F.shiftright("place", 6).alias("at")).agg(bits).toArrow()
    marks = np.zeros(1 << (MARK_BITS - 6), np.int64)
    marks[found.column("at").to_numpy()] = found.column("bits").to_numpy()
    return marks.view(np.uint64)


def marked(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes may be in the table."""
    place = hashes >> np.uint64(64 - MARK_BITS)
    return ((marks[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1)).astype(bool)

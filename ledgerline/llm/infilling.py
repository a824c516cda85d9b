"""Fill-in-the-middle examples: a document cut in three, with the middle moved to the end.

Cuts lie between units: a word with the white space before it, or the white space that ends a text.
Units are found eight bytes at a time. The UTF-8 bytes of many texts are read as 64-bit numbers, in
which plain arithmetic marks each byte that ends a unit; counting the marks up to a number and inside
one then leads from the k-th unit to its last byte, without looking at single characters.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerline.llm.text_batches import runs, text_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKERS = "<[PSM]>"

_EACH = 0x0101010101010101
_TOP = np.uint64(0x80 * _EACH)
_LOW = np.uint64(0x7F * _EACH)
_EIGHT = np.uint64(8)


def _all(byte: int) -> np.uint64:
    """A number with this value in each of its eight bytes."""
    return np.uint64(byte * _EACH)


def white_space(x: np.ndarray) -> np.ndarray:
    """The top bit of each byte that is a space or one of 0x09 to 0x0D."""
    low = x & _LOW
    control = (low + _all(0x80 - 0x09)) & ~(low + _all(0x80 - 0x0E))
    space = ~((low ^ _all(0x20)) + _LOW)
    return (control | space) & ~x & _TOP


def first_bytes(x: np.ndarray) -> np.ndarray:
    """The top bit of each byte that begins a code point."""
    return (~x | (x << np.uint64(1))) & _TOP


class Marks:
    """Counts and finds marked bytes: the top bits of the bytes in an array of 64-bit numbers."""

    def __init__(self, marks: np.ndarray) -> None:
        self.marks = marks
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(marks), dtype=np.int64)])

    def count(self, end: np.ndarray) -> np.ndarray:
        """How many bytes before each position are marked."""
        word, inside = end >> 3, (end & 7).astype(np.uint64)
        lower = self.marks[word] & ((np.uint64(1) << (inside * _EIGHT)) - np.uint64(1))
        return self.before[word] + np.bitwise_count(lower)

    def find(self, k: np.ndarray) -> np.ndarray:
        """The position of the k-th marked byte, counted from 1."""
        word = np.searchsorted(self.before, k, "left") - 1
        left = (k - self.before[word]).astype(np.uint64)
        # Each byte of the product holds the marks up to and including it; those with fewer than `left` come before.
        upto = (self.marks[word] >> np.uint64(7)) * np.uint64(_EACH)
        reached = ((upto | _TOP) - left * np.uint64(_EACH)) & _TOP
        return 8 * word + 8 - np.bitwise_count(reached)


def cut_texts(texts: pa.Array, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Units of each text, and the code points of its prefix and middle.

    first and second are random numbers for each text; modulo the units plus one they give the units
    before the two cuts, in either order.
    """
    data, offsets = text_bytes(texts)
    found = np.zeros((3, len(texts)), np.int64)
    for start, end in runs(offsets):
        at = offsets[start : end + 1] - offsets[start]
        size = int(at[-1])
        raw = np.zeros(size // 8 * 8 + 16, np.uint8)
        raw[:size] = data[offsets[start] : offsets[end]]
        x = raw.view("<u8")
        blank = white_space(x)
        following = (blank >> _EIGHT) | (np.append(blank[1:], np.uint64(0)) << np.uint64(56))
        ends = following & ~blank
        last = at[1:][np.diff(at) > 0] - 1
        np.bitwise_or.at(ends, last >> 3, np.uint64(0x80) << ((last & 7).astype(np.uint64) * _EIGHT))
        # The byte before a text that opens with white space ends a text, so it is marked either way.
        units, points = Marks(ends), Marks(first_bytes(x))
        before = units.count(at[:-1])
        n = units.count(at[1:]) - before
        cuts = np.sort([first[start:end] % (n + 1), second[start:end] % (n + 1)], axis=0)
        places = [np.where(cut > 0, units.find(np.maximum(before + cut, 1)) + 1, at[:-1]) if size else at[:-1] for cut in cuts]
        marks = [points.count(place) for place in (at[:-1], *places)]
        found[:, start:end] = n, marks[1] - marks[0], marks[2] - marks[1]
    return found[0], found[1], found[2]


_CUT = StructType([StructField(name, LongType()) for name in ("n", "prefix_chars", "middle_chars")])


@F.arrow_udf(_CUT)
def _cuts(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    found = cut_texts(texts, *(x.to_numpy(zero_copy_only=False).astype(np.int64) for x in (first, second)))
    return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in found], _CUT.names)


def infill_documents(docs: DataFrame, fim_percent: int = 50, spm_percent: int = 80, seed: int = 42) -> DataFrame:
    """Make a fill-in-the-middle example of about `fim_percent` percent of the documents (doc_id, text).

    One row per document: doc_id, text (a null is empty), n (its units), form, prefix_chars and
    middle_chars (code points) and output. The form is

    * plain: the text as it is. Also for empty texts and for those that hold a marker themselves.
    * psm: <P>prefix<S>suffix<M>middle.
    * spm: <S>suffix<P>prefix<M>middle, for about `spm_percent` percent of the texts cut.

    Prefix, middle and suffix can be empty. All choices follow from seed and doc_id, so a run can be
    repeated; a null doc_id counts as an empty one, and rows with one doc_id are cut by the same
    numbers. Other columns are ignored. An empty table gives no rows.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    numbers = [F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), digest.alias("digest"))
    cut = docs.select("doc_id", "text", "digest", _cuts("text", numbers[0], numbers[1]).alias("cut"))
    plain = (F.col("text") == "") | F.col("text").rlike(MARKERS) | (numbers[2] % 100 >= fim_percent)
    form = F.when(plain, "plain").when(numbers[3] % 100 < spm_percent, "spm").otherwise("psm")
    cut = cut.select("doc_id", "text", "cut.*", form.alias("form"))
    start, length = F.col("prefix_chars").cast("int"), F.col("middle_chars").cast("int")
    prefix, middle = F.substring("text", F.lit(1), start), F.substring("text", start + 1, length)
    suffix = F.substring("text", start + length + 1, F.length("text"))
    output = (
        F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .otherwise(F.col("text"))
    )
    sizes = {name: F.when(F.col("form") != "plain", F.col(name)) for name in ("prefix_chars", "middle_chars")}
    return cut.withColumn("output", output).withColumns(sizes).select("doc_id", "text", "n", "form", *sizes, "output")


def restored(output: Column, form: Column) -> Column:
    """The text that an example was made of."""
    parts = F.split(output, MARKERS)
    first, second, last = parts[1], parts[2], parts[3]
    return F.when(form == "psm", F.concat(first, last, second)).when(form == "spm", F.concat(second, last, first)).otherwise(output)

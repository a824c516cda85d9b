"""I-Match fingerprints that survive edits.

A text is taken for the set of its terms in a band of document frequency: neither so common that
every text has them nor so rare that they say nothing. Random subsets of that lexicon are fixed
once; for each, the text's terms in the subset are sorted and hashed. An edit changes only the
hashes of the subsets that hold a changed term. Subsets come in several sizes, the more the longer
the text, so that short and long texts alike have subsets with about one of their terms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text_batches import NOT_ALPHANUMERIC, mix, shingle_sets

SUBSETS = 12
#: A subset of size k holds one lexicon term in 4 ** k. Every text has this many sizes at least.
SIZES = 6
_SEEDS = mix(np.arange(1, SUBSETS + 1, dtype=np.uint64))


def fit_lexicon(docs: DataFrame, rarest: float = 0.0005, commonest: float = 0.05) -> np.ndarray:
    """Hashes of the terms in a share of `rarest` to `commonest` of all documents, and in two at least.

    Every document's text is counted. At most the mean number of distinct terms of a document,
    divided by `rarest`, can reach that share, which bounds the result.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def told() -> pa.RecordBatch:
            terms, counts = np.unique(np.concatenate(waiting), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(counts)], ["term", "n"])

        for batch in batches:
            for terms in shingle_sets(batch.column("text"), 1, NOT_ALPHANUMERIC):
                waiting.append(terms)
                size += len(terms)
                if size > 4_000_000:
                    yield told()
                    waiting, size = [], 0
        if waiting:
            yield told()

    total = docs.count()
    counts = docs.select("text").mapInArrow(counted, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    kept = counts.where(F.col("n").between(max(2, rarest * total), max(2, commonest * total))).select("term")
    return np.sort(np.array([row["term"] for row in kept.collect()], np.int64).view(np.uint64))


def subset_hashes(terms: np.ndarray) -> np.ndarray:
    """16-bit hashes of a text's terms in each subset, by size and subset; 0 where it has none.

    Sizes go on until half of the subsets have none of the terms.
    """
    drawn = mix(terms[:, None] ^ _SEEDS)
    spread = mix(drawn)
    found: list[np.ndarray] = []
    while len(found) < SIZES or 2 * np.count_nonzero(found[-1]) > SUBSETS:
        held = drawn < np.uint64(((1 << 64) - 1) >> (2 * len(found)))
        found.append(np.where(held.any(0), mix((spread * held).sum(0, dtype=np.uint64)) % np.uint64(65535) + np.uint64(1), 0))
    return np.concatenate(found).astype(">u2")


def fingerprint_of(lexicon: np.ndarray, text: Column) -> Column:
    """The fingerprint of a text column, 4 hexadecimal digits for each subset; longer for very long texts.

    A text with words but none of the lexicon's is taken for all its words. A null text, or one
    without words, has zeros alone. Equal texts have equal fingerprints.
    """

    @F.arrow_udf("string")
    def found(texts: pa.Array) -> pa.Array:
        prints = []
        for terms in shingle_sets(texts, 1, NOT_ALPHANUMERIC):
            if len(lexicon):
                known = terms[lexicon[np.minimum(np.searchsorted(lexicon, terms), len(lexicon) - 1)] == terms]
                terms = known if len(known) else terms
            prints.append(subset_hashes(terms).tobytes().hex())
        return pa.array(prints, pa.string())

    return found(text)


def likeness_of(one: Column, other: Column) -> Column:
    """How alike two fingerprints are, 0 to 1: equal hashes among those of subsets that either uses.

    Only sizes count that both have and at which some subsets are empty, since fuller ones differ
    after any edit; the smallest subsets count if there is no such size. Fingerprints of zeros alone equal each other.
    Null if either fingerprint is.
    """

    @F.arrow_udf("double")
    def compared(ones: pa.Array, others: pa.Array) -> pa.Array:
        prints = [[bytes.fromhex(x or "0" * 4 * SIZES * SUBSETS) for x in column.to_pylist()] for column in (ones, others)]
        sizes = np.array([[len(x) // (2 * SUBSETS) for x in side] for side in prints], np.int64)
        most, common = int(sizes.max(initial=SIZES)), sizes.min(0)
        one, other = (np.frombuffer(b"".join(x.ljust(2 * SUBSETS * most, b"\0") for x in side), ">u2").reshape(-1, most, SUBSETS) for side in prints)
        used, same = (one > 0) | (other > 0), (one == other) & (one > 0)
        telling = ((one == 0).any(2) | (other == 0).any(2)) & (np.arange(most) < common[:, None])
        telling[np.arange(len(common)), common - 1] |= ~telling.any(1)
        share = (same.sum(2) * telling).sum(1) / np.maximum(1, (used.sum(2) * telling).sum(1))
        share[(one == other).all((1, 2))] = 1
        return pa.array(share, mask=np.array(ones.is_null()) | np.array(others.is_null()))

    return compared(one, other)

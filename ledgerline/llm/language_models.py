"""Training-data selection by cross-entropy difference.

Two bigram models are counted alike, one on chosen target documents and one on all documents, over
one vocabulary. Each word of a document is cheaper for one model or the other; the mean difference
says how much the document is like the target. Words outside the vocabulary are told apart by their
shape, so shouting, numbers and debris count too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import saved, written
from ledgerline.llm.marks import mark, marked
from ledgerline.llm.tallies import tally
from ledgerline.llm.text_batches import Words, mix, words

SHAPES = 108
START = SHAPES
FIRST_WORD = SHAPES + 1
SLOTS = 1 << 27
#: Pairs held in memory: 12 bytes each, 48 MB.
HELD_PAIRS = 4_000_000


def _byte_kinds() -> np.ndarray:
    """0 other marks, 1 small letter, 2 capital, 3 digit, 4 comma or full stop, 5 beyond ASCII."""
    kinds = np.zeros(256, np.int64)
    kinds[97:123], kinds[65:91], kinds[48:58], kinds[[44, 46]], kinds[128:] = 1, 2, 3, 4, 5
    return kinds


_KINDS = _byte_kinds()


@dataclass
class BigramModels:
    """words: sorted hashes of the vocabulary. pairs: sorted codes of the commonest pairs with a chance
    of their own. The gains are the background model's loss less the target model's: of those pairs,
    and of single tokens, to which backoff adds what the token before them makes of it. rarer: a
    table of the other pairs with a chance of their own, and what each adds to that sum (extra).
    marks: a bitmap of their hashes."""

    words: np.ndarray
    pairs: np.ndarray
    pair_gain: np.ndarray
    single_gain: np.ndarray
    backoff: np.ndarray
    rarer: DataFrame
    marks: np.ndarray


def token_numbers(vocabulary: np.ndarray, run: Words) -> np.ndarray:
    """Each word's place in the vocabulary after the shapes, or its shape."""
    if not len(run.hashes):
        return np.zeros(0, np.int64)
    length = np.minimum((run.ends - run.starts) // 4, 2)
    shape = (_KINDS[run.raw[run.starts]] * 6 + _KINDS[run.raw[run.ends - 1]]) * 3 + length
    if not len(vocabulary):
        return shape
    at = np.minimum(np.searchsorted(vocabulary, run.hashes), len(vocabulary) - 1)
    return np.where(vocabulary[at] == run.hashes, at + FIRST_WORD, shape)


def pair_codes(numbers: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A code for each token with the one before it; a text's first token follows START."""
    before = np.concatenate([[START], numbers[:-1]]) if len(numbers) else numbers
    before[bounds[:-1][bounds[:-1] < bounds[1:]]] = START
    return before << 32 | numbers


def _enough(limit: int, share: float, total: int) -> float:
    """Occurrences that count as enough: `limit`, or `share` of all if that is less, but two at least."""
    return max(2, min(limit, share * total))


def _vocabulary(docs: DataFrame, limit: int) -> tuple[np.ndarray, int]:
    """Words that occur `limit` times, in a small corpus a ten-thousandth of all; and how many words there are."""

    def codes(texts: pa.Array) -> Iterator[np.ndarray]:
        return (run.hashes for run in words(texts, fold=False, size=1 << 20))

    counts = tally({"n": docs}, codes).withColumnRenamed("code", "word").persist()
    total = counts.agg(F.sum("n")).first()[0] or 0
    found = counts.where(F.col("n") >= _enough(limit, 1e-4, total)).select("word").toArrow()["word"].to_numpy()
    counts.unpersist()
    return np.sort(found.view(np.uint64)), total


def _slot() -> Column:
    """A document id's place among SLOTS, from 1."""
    return F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS)) + 1


def target_texts(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The texts of the documents named by chosen, a table of distinct doc_id.

    A bitmap of the chosen ids' slots is broadcast: SLOTS bits, 16 MB, at most. The few other ids that
    share a slot with a chosen one are found by a join of ids alone, so texts stay where they are read
    while those ids fit a broadcast.
    """
    bit = F.bitmap_bit_position(_slot())
    marks = chosen.groupBy(F.bitmap_bucket_number(_slot()).alias("bucket")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.floor(byte / F.pow(F.lit(2), bit % 8)) % 2 == 1
    likely = docs.withColumn("bucket", F.bitmap_bucket_number(_slot())).join(F.broadcast(marks), "bucket").where(marked)
    likely = likely.where("doc_id is not null")
    others = written(likely.select("doc_id").distinct().join(chosen, "doc_id", "left_anti"))
    return likely.select("doc_id", "text").join(others, "doc_id", "left_anti").select("text")


def _pairs(target: DataFrame, every: DataFrame, vocabulary: np.ndarray, total_words: int) -> DataFrame:
    """How often each pair of tokens follows one another in two tables of texts: pair, target and every."""
    # Multiplying by an odd number spreads the pairs over all numbers of so many bits, one to one.
    half = (FIRST_WORD + len(vocabulary)).bit_length()
    mask, spread = (1 << 2 * half) - 1, 0x9E3779B97F4A7C15
    back = pow(spread, -1, 1 << 2 * half)

    def codes(texts: pa.Array) -> Iterator[np.ndarray]:
        for run in words(texts, fold=False, size=1 << 20):
            pair = pair_codes(token_numbers(vocabulary, run), run.bounds).view(np.uint64)
            pair = pair >> np.uint64(32) << np.uint64(half) | pair & np.uint64(0xFFFFFFFF)
            yield pair * np.uint64(spread) & np.uint64(mask)

    def named(code: np.ndarray) -> np.ndarray:
        pair = code * np.uint64(back) & np.uint64(mask)
        return pair >> np.uint64(half) << np.uint64(32) | pair & np.uint64((1 << half) - 1)

    ranges = min(max(8, (total_words >> 20).bit_length()), 2 * half)
    return tally({"target": target, "every": every}, codes, 2 * half, ranges, named).withColumnRenamed("code", "pair")


def fit_models(
    docs: DataFrame, chosen: DataFrame, word_limit: int = 100, pair_limit: int = 5, held_pairs: int = HELD_PAIRS, weight: float = 50.0
) -> BigramModels:
    """Count the background model on all documents and the target model on those that chosen names.

    Every document counts. A word is in the vocabulary if it occurs `word_limit` times, and a pair of
    tokens has a chance of its own from `pair_limit` times on, so both grow with the corpus; a small
    corpus needs fewer. Rarer pairs fall back on the chance of the second token; `weight` is how many
    pairs that chance is worth. The commonest of these pairs, at most `held_pairs`, are held in memory, the
    others in a table.
    """
    vocabulary, total_words = _vocabulary(docs, word_limit)
    counts = _pairs(target_texts(docs, chosen), docs, vocabulary, total_words).persist()
    size = FIRST_WORD + len(vocabulary)
    own = F.col("every") >= _enough(pair_limit, 1e-6, total_words)
    values = [F.col("target"), F.col("every"), F.when(own, F.col("target")).otherwise(0), F.when(own, F.col("every")).otherwise(0)]

    def sums(token: Column, columns: list[Column]) -> np.ndarray:
        rows = counts.groupBy(token.alias("token")).agg(*(F.sum(column).alias(f"n{i}") for i, column in enumerate(columns))).toArrow()
        found = np.zeros((size, len(columns)))
        found[rows["token"].to_numpy()] = np.stack([rows[f"n{i}"].to_numpy() for i in range(len(columns))], 1)
        return found

    first, kept = np.split(sums(F.shiftright("pair", 32), values), 2, axis=1)
    second = sums(F.col("pair").bitwiseAND(0xFFFFFFFF), values[:2])
    single = (second + 1) / (second.sum(0) + size)
    backoff = (first - kept + weight) / (first + weight)
    single_gain, backoff_gain = (np.log(x[:, 0]) - np.log(x[:, 1]) for x in (single, backoff))
    tables = docs.sparkSession.sparkContext.broadcast((first + weight, backoff, single))

    def pair_gain(rows: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """The pairs' codes and gains."""
        seen, left, alone = tables.value
        code, times = rows["pair"].to_numpy(), np.stack([rows["target"].to_numpy(), rows["every"].to_numpy()], 1)
        chance = times / seen[code >> 32] + left[code >> 32] * alone[code & 0xFFFFFFFF]
        return code, np.log(chance[:, 0]) - np.log(chance[:, 1])

    def extra(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, left, alone = tables.value
        for batch in batches:
            code, gain = pair_gain(batch)
            chance = left[code >> 32] * alone[code & 0xFFFFFFFF]
            more = gain - np.log(chance[:, 0]) + np.log(chance[:, 1])
            yield pa.RecordBatch.from_arrays([pa.array(code), pa.array(more), pa.array(mix(code.view(np.uint64)).view(np.int64))], ["pair", "extra", "hash"])

    def gains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            code, gain = pair_gain(batch)
            yield pa.RecordBatch.from_arrays([pa.array(code), pa.array(gain.astype(np.float32))], ["pair", "gain"])

    # Pairs are held from the lowest level of frequency at which they all fit in.
    level = F.floor(16 * F.log2("every"))
    room, least = held_pairs, 1 << 20
    for row in counts.where(own).groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        room -= row["count"]
        if room < 0:
            break
        least = row["level"]
    rarer = saved(counts.where(own & (level < least)).mapInArrow(extra, "pair long, extra double, hash long"))
    held = counts.where(own & (level >= least)).mapInArrow(gains, "pair long, gain float").toArrow()
    code, gain = held["pair"].to_numpy(), held["gain"].to_numpy()
    counts.unpersist()
    order = np.argsort(code)
    return BigramModels(vocabulary, code[order], gain[order], single_gain, backoff_gain, rarer.drop("hash"), mark(rarer))


def score_documents(docs: DataFrame, targets: DataFrame, held_pairs: int = HELD_PAIRS) -> DataFrame:
    """Score documents (doc_id, text) against the target documents named by a table of doc_id.

    One row per document: doc_id, n_tokens and score, the mean over its words of the background
    model's loss less the target model's, in nats. Above 0 a document is more like the target.
    The commonest `held_pairs` pairs of words are looked up in memory, rarer ones by a join.

    A null text, or one without words, scores 0, and so does every document if there is no target.
    Repeated rows are scored one by one; other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType
    chosen = targets.select(F.col("doc_id").cast(id_type)).where("doc_id is not null").distinct()
    if not chosen.take(1):
        n_tokens = F.size(F.filter(F.split(F.coalesce("text", F.lit("")), r"[ \t-\r]+"), lambda word: word != "")).cast("long")
        return docs.select("doc_id", n_tokens.alias("n_tokens"), F.lit(0.0).alias("score"))
    model = fit_models(docs, chosen, held_pairs=held_pairs)
    parts = [model.words, model.pairs, model.pair_gain, model.single_gain, model.backoff, model.marks]
    held = docs.sparkSession.sparkContext.broadcast(parts)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each document, with a negative pair, and one for each of its pairs that may be in the table."""
        vocabulary, pairs, pair_gain, single_gain, backoff, marks = held.value
        for batch in batches:
            rows = batch.column("row").to_numpy()
            for run in words(batch.column("text"), fold=False):
                length = np.diff(run.bounds)
                row, ids = rows[run.first : run.first + len(length)], batch.column("doc_id").slice(run.first, len(length))
                codes = pair_codes(token_numbers(vocabulary, run), run.bounds)
                gain, other = single_gain[codes & 0xFFFFFFFF] + backoff[codes >> 32], np.ones(len(codes), bool)
                if len(pairs):
                    at = np.minimum(np.searchsorted(pairs, codes), len(pairs) - 1)
                    other = pairs[at] != codes
                    gain = np.where(other, gain, pair_gain[at])
                other &= marked(marks, mix(codes.view(np.uint64)))
                sums = np.diff(np.concatenate([[0.0], np.cumsum(gain)])[run.bounds])
                yield told(-1 - row, row, ids, length, sums)
                asked = np.repeat(row, length)[other]
                yield told(codes[other], asked, pa.nulls(len(asked), ids.type), np.zeros(len(asked), np.int64), np.zeros(len(asked)))

    def told(pair: np.ndarray, row: np.ndarray, ids: pa.Array, length: np.ndarray, gain: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(pair), pa.array(row), ids, pa.array(length), pa.array(gain)], ["pair", "row", "doc_id", "n_tokens", "gain"])

    kinds = f"pair long, row long, doc_id {id_type.simpleString()}, n_tokens long, gain double"
    found = docs.withColumn("row", F.monotonically_increasing_id()).mapInArrow(scored, kinds)
    found = found.join(model.rarer, "pair", "left").withColumn("gain", F.col("gain") + F.coalesce("extra", F.lit(0.0)))
    found = found.groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.max("n_tokens").alias("n_tokens"), F.sum("gain").alias("gain"))
    return found.select("doc_id", "n_tokens", (F.col("gain") / F.greatest("n_tokens", F.lit(1))).alias("score"))

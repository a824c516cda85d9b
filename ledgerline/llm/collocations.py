"""Phrases whose words stand together more often than chance, for each language.

Only the longest windows of words are counted, one from each word on and padded at the end of a piece of
text; a ROLLUP over their words then sums up the counts of all shorter phrases, down to single words and
the language's total.

Most windows of a corpus occur once and can't matter, as no part of a frequent phrase is rarer than the
phrase. So windows are first cut short, by padding, to phrases that are frequent enough. These are found
size by size: phrases whose two parts were frequent are counted by hash, and the frequent ones marked in
a bitmap of fixed size. Phrases that share a mark are cut less often than they could be; no count of a
frequent phrase changes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.components import saved
from ledgerline.llm.marks import mark, marked
from ledgerline.llm.text_batches import Words, folded, mix, words

STOPS = b".,;:!?\n\x0b\x0c\r"
BLANKS = b" \t"
#: Phrases that a task counts before it passes them on.
HELD = 1_500_000
RUN_BYTES = 1 << 20
#: Parts that each language's phrases are ranked in first.
RANK_PARTS = 32


@dataclass
class Phrases:
    """The phrases that begin at each word of a run.

    size: words of the longest one that is marked as frequent. key: a hash of it and its language.
    text: the batch's text that the word is in. larger: hashes of the phrases that are longer by a
    word than the sizes marked, where both of their parts are frequent.
    """

    run: Words
    text: np.ndarray
    size: np.ndarray
    key: np.ndarray
    larger: np.ndarray


def _later(values: np.ndarray, i: int) -> np.ndarray:
    """The values i places on, and zeros at the end."""
    return np.append(values[i:], np.zeros(min(i, len(values)), values.dtype))


def _phrases(batch: pa.RecordBatch, marks: list[np.ndarray]) -> Iterator[Phrases]:
    """marks: bitmaps of the frequent phrases of two words, three, and so on."""
    languages = batch.column("code").to_numpy().view(np.uint64)
    stop = np.zeros(256, bool)
    stop[list(STOPS)] = True
    for run in words(batch.column("text"), STOPS + BLANKS, size=RUN_BYTES):
        if not len(run.hashes):
            continue
        text = np.repeat(np.arange(run.first, run.first + len(run.bounds) - 1), np.diff(run.bounds))
        stops = np.append(0, np.cumsum(stop[run.raw]))
        possible = np.append((text[1:] == text[:-1]) & (stops[run.starts[1:]] == stops[run.ends[:-1]]), False)
        whole = mix(languages[text]) + run.hashes
        size, key = np.ones(len(text), np.int64), whole
        for i, known in enumerate(marks, 1):
            whole = mix(whole) + _later(run.hashes, i)
            found = possible & marked(known, mix(whole))
            size, key = size + found, np.where(found, whole, key)
            possible = found & _later(found, 1)
        larger = mix(mix(whole) + _later(run.hashes, len(marks) + 1))[possible]
        yield Phrases(run, text, size, key, larger)


def _counted(batches: Iterator[pa.RecordBatch], marks: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Hashes of the phrases that are longer by a word than those marked, counted some millions at a time."""

    def summed(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        phrases, counts = np.unique(np.concatenate(held), return_counts=True)
        yield from pa.table({"phrase": phrases.view(np.int64), "n": counts}).to_batches(1 << 16)

    held, size = [np.zeros(0, np.uint64)], 0
    for batch in batches:
        for phrases in _phrases(batch, marks):
            held.append(phrases.larger)
            size += len(held[-1])
            if size >= HELD:
                yield from summed(held)
                held, size = [np.zeros(0, np.uint64)], 0
    yield from summed(held)


def _marks(texts: DataFrame, longest: int, least: int) -> Broadcast[list[np.ndarray]]:
    """A bitmap for each size from two words on, by the first bits of the phrases' hashes."""
    context = texts.sparkSession.sparkContext
    marks = context.broadcast([])
    for _ in range(1, longest):
        known = marks
        phrases = texts.mapInArrow(lambda batches, known=known: _counted(batches, known.value), "phrase long, n long")
        phrases = phrases.groupBy("phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
        marks = context.broadcast([*known.value, mark(phrases.select(F.col("phrase").alias("hash")))])
    return marks


def _strings(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The stretches of a run's bytes as strings."""
    offsets = np.append(0, np.cumsum(ends - starts))
    data = raw[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)]
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string())


def _windows(batch: pa.RecordBatch, marks: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The longest frequent phrase from each word on, padded; equal ones of a run are counted together."""
    for phrases in _phrases(batch, marks):
        _, at, counts = np.unique(phrases.key, return_index=True, return_counts=True)
        run, columns = phrases.run, {"lang": batch.column("lang").take(pa.array(phrases.text[at]))}
        raw = folded(run.raw)
        for i in range(len(marks) + 1):
            word = np.minimum(at + i, len(phrases.key) - 1)
            columns[f"w{i}"] = _strings(raw, run.starts[word], np.where(phrases.size[at] > i, run.ends[word], run.starts[word]))
        yield pa.RecordBatch.from_pydict(columns | {"n": counts})


def count_phrases(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """Occurrences of every phrase of up to `longest` words that occurs `least` times in its language.

    Columns lang, phrase, size (its words) and n. The row of size 0 has the language's number of words.
    """
    lang = F.coalesce("lang", F.lit("und"))
    texts = docs.select("text", lang.alias("lang"), F.xxhash64(lang).alias("code"))
    marks = _marks(texts, longest, least)
    names = [f"w{i}" for i in range(longest)]

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _windows(batch, marks.value)

    schema = ", ".join(["lang string", *(f"{name} string" for name in names), "n long"])
    counted = texts.mapInArrow(windows, schema).groupBy("lang", *names).agg(F.sum("n").alias("n"))
    summed = counted.rollup("lang", *names).agg(F.sum("n").alias("n"), F.grouping_id().alias("rolled"))
    # A word that is summed over is null; one that only pads a window is empty.
    size = longest - F.bit_count("rolled")
    whole = F.forall(F.array(*names), lambda word: word.isNull() | (word != ""))
    kept = summed.where((size == 0) | (whole & (size > 0) & (F.col("n") >= least)))
    return kept.select("lang", F.concat_ws(" ", *names).alias("phrase"), size.cast("int").alias("size"), "n")


def mine_phrases(docs: DataFrame, longest: int = 3, least: int = 10, covered_percent: int = 50, top: int = 2000) -> DataFrame:
    """The phrases of 2 to `longest` words that stick together most in each language.

    docs has text and lang; a null lang is `und`, a null text is empty. A-Z count as a-z. Texts are cut
    at stops and line ends, and words are parted by blanks. A phrase that occurs a times is cut in two
    where its parts, with l and r occurrences, explain it best: at the lowest score
    1000000 * a * a / (l * r), rounded down, and there at the earliest cut. Phrases of fewer than `least`
    occurrences are left out, as are those of which `covered_percent` percent or more lie in one longer
    phrase.

    The first `top` of each language by score, then a (both falling), then phrase: lang, rank, phrase,
    a, l, r, n (the language's words) and score. Other columns are ignored. An empty table, or one
    without such phrases, gives no rows.
    """
    counts = saved(count_phrases(docs, longest, least))
    totals = counts.where("size = 0").select("lang", F.col("n").alias("total"))
    phrases = counts.where("size > 0").select("lang", "phrase", F.col("n").alias("a"), "size")
    parts = F.split("phrase", " ")
    candidates = phrases.where("size > 1")

    cuts = F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")
    cut = candidates.select("lang", "phrase", "a", "size", cuts)
    cut = cut.withColumns({"first": F.concat_ws(" ", F.slice(parts, 1, F.col("cut"))), "rest": F.concat_ws(" ", F.slice(parts, F.col("cut") + 1, F.col("size")))})
    for part, count in (("first", "l"), ("rest", "r")):
        cut = cut.join(phrases.select("lang", F.col("phrase").alias(part), F.col("a").alias(count)), ["lang", part])
    a, left, right = (F.col(name).cast("decimal(15,0)") for name in ("a", "l", "r"))
    cut = cut.withColumns({"above": a * a * F.lit(1_000_000).cast("decimal(7,0)"), "below": left * right})
    cut = cut.withColumn("score", F.expr("above div below"))
    scored = cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("found"))

    # A phrase within a longer one also lies in one that is longer by a word and no rarer.
    inner = F.explode(F.array(F.concat_ws(" ", F.slice(parts, 2, F.col("size"))), F.concat_ws(" ", F.slice(parts, 1, F.col("size") - 1))))
    longer = candidates.where("size > 2").select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(100 * F.coalesce("longer", F.lit(0)) < covered_percent * F.col("a"))

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    kept = kept.select("lang", "phrase", "a", "found.score", "found.l", "found.r", F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS)).alias("part"))
    first = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top)
    best = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    best = best.join(totals, "lang")
    return best.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")

"""Benchmark decontamination: find benchmark passages in documents with a prefix-filtered join.

Every item is cut into windows of consecutive words. A document holds a window only if it holds all
its words, so it is enough to look for one, the window's rarest. Documents' words are joined with
these rarest words; their places in windows say where a window would have to begin and end, and the
words there are joined with the windows themselves.

All of it is DataFrame functions. The rarest words are broadcast: a window's words share few of them,
so they are far fewer than the windows. The windows are broadcast if Spark finds them small enough,
and otherwise shuffled together with the passages of documents that may equal one. Either way the
documents are read once.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.components import saved, written

WINDOW_WORDS = 13
#: Rarest words that are broadcast at a time, some 100 MB of them.
BLOCK_WORDS = 1_000_000
NOT_IN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z as a-z. Null has no words."""
    folded = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(folded, NOT_IN_WORDS), "")


def window_index(benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """The distinct windows of all items: the rarest word, its place, the window and its items.

    Rarity is counted over the items; among words as rare, the longest is taken. Items without an id
    keep their windows, with no id to report.
    """
    rows = benchmark.select("item_id", words_of(F.col("text")).alias("words"), F.monotonically_increasing_id().alias("row"))
    tokens = rows.select("item_id", "row", F.size("words").alias("n"), F.posexplode("words").alias("at", "word"))
    tokens = tokens.join(tokens.groupBy("word").agg(F.count("*").alias("often")), "word")
    ahead = Window.partitionBy("row").orderBy("at").rowsBetween(0, size - 1)
    rarest = F.min(F.struct("often", (-F.length("word")).alias("short"), "word", "at")).over(ahead)
    windows = tokens.select("item_id", "n", "at", rarest.alias("rarest"), F.collect_list("word").over(ahead).alias("window"))
    windows = windows.where(F.col("at") <= F.greatest(F.col("n") - size, F.lit(0)))
    index = windows.groupBy(F.col("rarest.word").alias("word"), (F.col("rarest.at") - F.col("at")).alias("place"), "window")
    return index.agg(F.collect_set("item_id").alias("items"))


def passages(words: DataFrame, keys: DataFrame) -> DataFrame:
    """The passages of documents (row, doc_id, words) that may be a window: one around each of the rarest
    words in keys for each of its spots. An empty one at the end of each document has a text of its own."""
    places = words.select("*", F.posexplode(F.array_append("words", F.lit(""))).alias("at", "word"))
    near = places.join(F.broadcast(keys), "word").select("row", "doc_id", "words", "at", F.explode("spots").alias("spot"))
    start, length = F.col("at") - F.col("spot.place"), F.col("spot.length")
    near = near.where((start >= 0) & (start + length <= F.size("words")))
    window = F.when(length == 0, F.array(F.concat(F.lit(" "), "row"))).otherwise(F.slice("words", start + 1, length))
    return near.select("row", "doc_id", F.size("words").alias("n"), F.struct(start.alias("start"), (start + length).alias("end")).alias("span"), window.alias("window"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS, percent: int = 5, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Judge documents (doc_id, text) by the benchmark items (item_id, text) that they repeat.

    A window is `size` consecutive words of an item; an item of fewer words, but not none, is one
    window. One row per document: doc_id, n_words, n_hit (its words inside any occurrence of a
    window), n_items, items_sha256 (of the ids of the items with occurring windows, sorted as
    strings and joined by commas) and contaminated (n_hit is at least `percent` of n_words).

    A null or empty text has no words and is clean. Repeated rows are judged one by one. Other
    columns are ignored. Without items every document is clean.
    """
    index = written(window_index(benchmark, size))
    spots = F.collect_set(F.struct("place", F.size("window").alias("length")))
    keys = saved(index.groupBy("word").agg(spots.alias("spots")))
    blocks = max(1, -(-keys.count() // block_words))
    words = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), words_of(F.col("text")).alias("words"))
    if blocks > 1:
        words = written(words)
    # the empty passage at the end of each text keeps documents without a match
    end = docs.sparkSession.sql("SELECT '' word, array(struct(0 place, 0 length)) spots")
    found = [passages(words, keys.where(F.pmod(F.xxhash64("word"), F.lit(blocks)) == block).unionByName(end)) for block in range(blocks)]
    matches = reduce(DataFrame.unionByName, found).join(index.select("window", "items"), "window", "left")
    matches = matches.where(F.col("items").isNotNull() | (F.col("span.start") == F.col("span.end")))
    judged = matches.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"),
        F.first("n").cast("long").alias("n_words"),
        F.array_sort(F.collect_set("span")).alias("spans"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("hit"), F.lit(0).alias("upto")),
        lambda seen, span: F.struct(
            (seen["hit"] + F.greatest(span["end"] - F.greatest(span["start"], seen["upto"]), F.lit(0))).alias("hit"),
            F.greatest(seen["upto"], span["end"]).alias("upto"),
        ),
        lambda seen: seen["hit"].cast("long"),
    )
    ids = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    judged = judged.select("doc_id", "n_words", covered.alias("n_hit"), F.size("items").cast("long").alias("n_items"), F.sha2(ids, 256).alias("items_sha256"))
    return judged.withColumn("contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words")))

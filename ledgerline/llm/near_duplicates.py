"""Near-duplicate documents: a Jaccard join on word shingles with signature trees.

Two documents link when their sets of five-word shingles overlap by 75 percent or more. The join
finds every link's group, however large, without listing the pairs:

1. Documents with equal sets are one from here on.
2. Documents are dealt into blocks. Each set has BANDS keys, each made of ROWS independent minima over
   its shingles, and sets that share a key are in one block. Two sets with the least similarity that
   links them share none with a chance below one in a billion.
3. Within a block a signature tree is joined with itself, by exact overlaps. A block too large for one
   task is split, and every pair of its parts is a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components, saved
from ledgerline.llm.signature_tree import SignatureTree
from ledgerline.llm.text_batches import mix, shingle_sets

PERCENT = 75
BANDS = 55
ROWS = 4
TASK_SHINGLES = 4_000_000
_MULTIPLIERS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def block_keys(shingles: np.ndarray) -> np.ndarray:
    """The keys of a set that is not empty."""
    least = np.full(BANDS * ROWS, (1 << 64) - 1, np.uint64)
    for at in range(0, len(shingles), 1024):
        np.minimum(least, (shingles[at : at + 1024, None] * _MULTIPLIERS).min(0), out=least)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in least.reshape(ROWS, BANDS):
        keys = mix(keys * np.uint64(3) + row)
    return keys


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each document: the size of its set, a 128-bit key of the set, and the block keys."""
    for batch in batches:
        sizes, low, high, keys = [], [], [], [np.zeros(0, np.uint64)]
        for found in shingle_sets(batch.column("text")):
            sizes.append(len(found))
            low.append(int(found.sum(dtype=np.uint64).view(np.int64)))
            high.append(int(mix(found).sum(dtype=np.uint64).view(np.int64)))
            if len(found):
                keys.append(block_keys(found))
        ends = np.concatenate([[0], np.cumsum(np.array(sizes, np.int64) > 0) * BANDS])
        blocks = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(keys).view(np.int64)))
        numbers = [pa.array(x, pa.int64()) for x in (sizes, low, high)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *numbers, blocks], ["doc_id", "n_shingles", "low", "high", "keys"])


def _joined(block: pa.Table) -> pa.Table:
    """Each document of a block, or of two parts of one, with the smallest id of its group."""
    ids = block.column("doc_id").combine_chunks()
    sets = [found for chunk in block.column("text").chunks for found in shingle_sets(chunk)]
    bounds = np.concatenate([[0], np.cumsum([len(found) for found in sets])])
    groups = SignatureTree(np.concatenate(sets), bounds, PERCENT).groups()
    table = pa.table({"a": ids, "group": groups})
    least = table.group_by("group").aggregate([("a", "min")])
    return table.join(least, "group").select(["a", "a_min"]).rename_columns(["a", "b"])


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents (doc_id, text) by near-duplicate links.

    One row per document: doc_id, n_shingles (distinct shingles) and component_id, the smallest
    doc_id that links reach from it, itself included. A null text, or one without words, has no
    shingles and links with nothing. Repeated rows stay and share their group. Other columns are
    ignored.
    """
    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    features = saved(docs.mapInArrow(_features, f"doc_id {id_type}, n_shingles long, low long, high long, keys array<long>"))
    equal = features.where("n_shingles > 0 and doc_id is not null").groupBy("low", "high")
    equal = equal.agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("keys").alias("keys"))

    entries = equal.select("doc_id", F.explode("keys").alias("key")).repartition("key")
    shared = entries.groupBy("key").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")).where("leader < last")
    pairs = entries.join(shared.select("key", "leader").hint("shuffle_hash"), "key")
    blocks = connected_components(pairs.select(F.col("doc_id").alias("a"), F.col("leader").alias("b")))
    sizes = features.groupBy(F.col("doc_id").alias("node")).agg(F.max("n_shingles").alias("n_shingles"))
    blocks = saved(blocks.join(sizes, "node"))

    parts = blocks.groupBy("component").agg(F.ceil(F.sum("n_shingles") / TASK_SHINGLES).alias("parts"))
    part, other = F.pmod(F.xxhash64("node"), F.col("parts")), F.col("other")
    placed = blocks.join(parts, "component").withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    placed = placed.select(F.col("node").alias("doc_id"), "component", F.least(part, other).alias("part"), F.greatest(part, other).alias("other"))
    links = docs.join(placed, "doc_id").groupBy("component", "part", "other").applyInArrow(_joined, f"a {id_type}, b {id_type}")

    groups = connected_components(links)
    least = equal.select("low", "high", F.col("doc_id").alias("least")).join(groups, F.col("least") == F.col("node"), "left")
    least = least.select("low", "high", F.coalesce("component", "least").alias("component_id"))
    found = features.join(least, ["low", "high"], "left")
    alone = (F.col("n_shingles") == 0) | F.col("component_id").isNull()
    return found.select("doc_id", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))

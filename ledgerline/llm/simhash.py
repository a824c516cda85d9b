"""SimHash near-duplicates: fingerprints of word shingles, linked at a few differing bits.

A fingerprint's 64 bits are cut into PARTS parts. Two fingerprints that differ in at most RADIUS bits
agree on all but RADIUS parts at least, so each one is filed under every choice of the other parts, and
links are sought among those filed together: exact, and with about 32 bits to a key also narrow. The
fingerprints of a key form a BK-tree in the task that holds the key. No tree or list of fingerprints
passes through the driver, since both grow with the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ledgerline.llm.bk_trees import Forest
from ledgerline.llm.components import connected_components, saved

WORDS = 3
RADIUS = 3
PARTS = 6
SEED = 42
#: Rows of whole keys that a task looks at together.
TASK_ROWS = 500_000


def simhash(text: str) -> int:
    """The fingerprint of a text: a bit is set if it is set in over half the hashes of its shingles.

    Words are parted by white space, and A-Z count as a-z. A text with fewer words than a shingle is
    one shingle; one without words has fingerprint 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = [0, *(ends[: max(0, len(words) - WORDS)] + 1).tolist()]
    ends = ends[min(WORDS, len(words)) - 1 :].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), 1 << 14):
        pairs = zip(starts[at : at + (1 << 14)], ends[at : at + (1 << 14)], strict=True)
        hashes = b"".join([xxhash.xxh64_digest(line[start:end], SEED) for start, end in pairs])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big", signed=True)


def fingerprint_of(text: Column) -> Column:
    """The fingerprint of a text column as a 64-bit integer. A null text has fingerprint 0."""

    @F.arrow_udf(LongType())
    def found(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(text.as_py() or "") for text in texts], pa.int64())

    return found(text)


def block_keys(fingerprint: Column) -> Column:
    """All keys of a fingerprint: one for each choice of PARTS - RADIUS of its parts."""
    cuts = [64 * i // PARTS for i in range(PARTS + 1)]
    masks = [((1 << cuts[i + 1]) - 1) ^ ((1 << cuts[i]) - 1) for i in range(PARTS)]
    chosen = [sum(parts) for parts in combinations(masks, PARTS - RADIUS)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in chosen]
    return F.array(*(F.xxhash64(F.lit(i), fingerprint.bitwiseAND(F.lit(mask))) for i, mask in enumerate(signed)))


def _links(blocks: pa.Table) -> pa.RecordBatch:
    """Each document that is linked, with the first one of its group."""
    keys, points, ids = (blocks.column(name).combine_chunks() for name in ("key", "fingerprint", "doc_id"))
    keys = np.cumsum(np.diff(keys.to_numpy(), prepend=keys[0].as_py()) != 0)
    group = Forest(keys, points.to_numpy().view(np.uint64)).groups(RADIUS)
    linked = np.flatnonzero(group != np.arange(len(group)))
    return pa.RecordBatch.from_arrays([ids.take(pa.array(linked)), ids.take(pa.array(group[linked]))], ["a", "b"])


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within the keys of a sorted partition, some whole keys at a time."""
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= TASK_ROWS and len(batch):
            keys = (table := pa.Table.from_batches(held)).column("key").to_numpy()
            whole = int(np.searchsorted(keys, keys[-1]))
            if whole:
                yield _links(table[:whole])
            held, rows = table[whole:].to_batches(), 0
    if held and (table := pa.Table.from_batches(held)).num_rows:
        yield _links(table)


def simhash_groups(docs: DataFrame) -> DataFrame:
    """Group documents (doc_id, text) whose fingerprints differ in at most RADIUS bits.

    One row per document: doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id
    that links reach from it, itself included. A null text, or one without words, has fingerprint 0 and
    links like any other. Repeated rows stay. A null doc_id is never a component_id, unless all
    documents of the group have none. Other columns are ignored; an empty table gives no rows.
    """
    prints = saved(docs.select("doc_id", fingerprint_of(F.col("text")).alias("fingerprint")))
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")))
    filed = distinct.where("doc_id is not null").select(F.explode(block_keys(F.col("fingerprint"))).alias("key"), "fingerprint", "doc_id")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    links = filed.repartition("key").sortWithinPartitions("key").mapInArrow(_linked, f"a {id_type}, b {id_type}")
    groups = connected_components(links)
    named = distinct.join(groups, F.col("doc_id") == F.col("node"), "left")
    named = named.select("fingerprint", F.coalesce("component", "doc_id").alias("component_id"))
    found = prints.join(named, "fingerprint")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")

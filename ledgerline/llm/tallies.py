"""How often each code occurs in a corpus, for far more codes than fit in memory.

Nearly every pair of words in a text is new, so counting them by a plain grouping shuffles about as many
rows as the corpus has words. Here each task sorts its codes and sends the steps from one to the next,
which take a fraction of the space of rows; the tasks that receive a range of codes add up the counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Codes that a task sorts at once: 16 MB.
SORTED_AT_ONCE = 1 << 21


def pack(values: np.ndarray) -> bytes:
    """Compress whole numbers: bytes of the same weight lie together, so small numbers take little space."""
    return pa.compress(values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes(), codec="zstd", asbytes=True)


def unpack(packed: bytes, n: int) -> np.ndarray:
    """The n numbers that were packed."""
    raw = pa.decompress(packed, decompressed_size=8 * n, codec="zstd", asbytes=True)
    return np.frombuffer(raw, np.uint8).reshape(8, n).T.copy().view(np.uint64).ravel()


def tally(
    texts: dict[str, DataFrame],
    codes: Callable[[pa.Array], Iterator[np.ndarray]],
    bits: int = 64,
    ranges: int = 8,
    named: Callable[[np.ndarray], np.ndarray] = lambda code: code,
) -> DataFrame:
    """Count the codes of several tables of texts side by side.

    texts: tables with a column text, by the name of their column of counts. codes: gives the codes of a
    column of texts, unsigned numbers below 2 ** bits that are spread evenly. They are dealt out in
    2 ** ranges ranges. named: turns codes into those to return. One row per code that occurs: code, and
    a count for each table.
    """
    firsts = np.arange(1 << ranges, dtype=np.uint64) << np.uint64(bits - ranges)
    names = list(texts)

    def sent(kind: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def packed(held: list[np.ndarray]) -> pa.RecordBatch:
            found, times = np.unique(np.concatenate(held), return_counts=True)
            cuts = np.append(np.searchsorted(found, firsts), len(found)).tolist()
            rows = [
                (i, kind, end - start, pack(np.diff(found[start:end], prepend=firsts[i])), pack(times[start:end]))
                for i, (start, end) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))
                if start < end
            ]
            types = (pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary())
            columns = [pa.array(column, of) for column, of in zip(zip(*rows, strict=True), types, strict=True)]
            return pa.RecordBatch.from_arrays(columns, ["part", "kind", "size", "steps", "times"])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held, size = [], 0
            for batch in batches:
                for some in codes(batch.column("text")):
                    if len(some):
                        held.append(some)
                        size += len(some)
                    if size >= SORTED_AT_ONCE:
                        yield packed(held)
                        held, size = [], 0
            if held:
                yield packed(held)

        return run

    def added(table: pa.Table) -> pa.Table:
        sizes, kinds = table["size"].to_pylist(), table["kind"].to_numpy()
        first = firsts[table["part"][0].as_py()]
        every = np.concatenate([np.cumsum(unpack(s.as_py(), n), dtype=np.uint64) + first for s, n in zip(table["steps"], sizes, strict=True)])
        times = np.concatenate([unpack(t.as_py(), n) for t, n in zip(table["times"], sizes, strict=True)]).astype(np.int64)
        kind = np.repeat(kinds, sizes)
        order = np.argsort(every, kind="stable")
        every = every[order]
        starts = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]]))
        sums = [np.add.reduceat(np.where(kind == k, times, 0)[order], starts) for k in range(len(names))]
        return pa.table([pa.array(named(every[starts]).view(np.int64)), *map(pa.array, sums)], ["code", *names])

    parts = None
    for kind, table in enumerate(texts.values()):
        rows = table.select("text").mapInArrow(sent(kind), "part int, kind int, size long, steps binary, times binary")
        parts = rows if parts is None else parts.unionByName(rows)
    return parts.groupBy("part").applyInArrow(added, ", ".join(f"{name} long" for name in ["code", *names]))

"""Vectorised word hashing over Arrow string columns.

The operators that run Python inside tasks read texts as Arrow batches and work on their UTF-8
bytes with numpy, so no Python object is made for a word. Texts are taken in runs of about a
megabyte, which bounds the memory of a task whatever the batch size; one text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

RUN_BYTES = 1 << 19
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: ASCII bytes other than letters and digits.
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def _byte_codes(fold: bool) -> np.ndarray:
    """A 64-bit code for each byte; with fold, A-Z are coded as a-z."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
    if fold:
        codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    return codes


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest run seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                powers = np.full(n, base & _MASK, np.uint64)
                powers[0] = 1
                setattr(self, name, np.cumprod(powers, dtype=np.uint64))
        return self.up, self.down


_POWERS = _Powers()
_CODES = {fold: _byte_codes(fold) for fold in (False, True)}


@dataclass
class Words:
    """The words of a run of texts.

    hashes: one 64-bit value for each word. bounds: words bounds[i] to bounds[i + 1] belong to
    text i. first: position of text 0 in its batch. raw, starts, ends: the run's bytes and where
    each word lies in them.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    first: int
    raw: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its texts; a null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8), offsets


def runs(offsets: np.ndarray, size: int = RUN_BYTES) -> Iterator[tuple[int, int]]:
    """Cut texts into runs of whole texts of about `size` bytes."""
    start, n = 0, len(offsets) - 1
    while start < n:
        end = int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        end = min(max(end, start + 1), n)
        yield start, end
        start = end


def words(
    column: pa.Array, separators: bytes = WHITE_SPACE, fold: bool = True, marks: bytes = b"", size: int = RUN_BYTES
) -> Iterator[Words]:
    """Hash every word (a longest run of bytes that are not separators) of a string column.

    fold: A-Z count as a-z. marks: one of these bytes between an ASCII letter and a separator is a
    word of its own.
    """
    data, offsets = text_bytes(column)
    inner, letter, mark = np.ones(256, bool), np.zeros(256, bool), np.zeros(256, bool)
    inner[list(separators)] = False
    letter[[*range(65, 91), *range(97, 123)]] = True
    mark[list(marks)] = True
    for start, end in runs(offsets, size):
        at = offsets[start : end + 1] - offsets[start]
        raw = data[offsets[start] : offsets[end]]
        n = len(raw)
        up, down = _POWERS.upto(n + 1)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_CODES[fold][raw] * up[:n], dtype=np.uint64, out=sums[1:])
        word = inner[raw]
        opens, closes = word.copy(), word.copy()
        opens[1:] &= ~word[:-1]
        closes[:-1] &= ~word[1:]
        cuts = at[1:-1][(at[1:-1] > 0) & (at[1:-1] < n)]
        opens[cuts] = word[cuts]
        closes[cuts - 1] = word[cuts - 1]
        if marks:
            alone = np.flatnonzero(mark[raw[1:]] & closes[1:] & ~opens[1:] & letter[raw[:-1]]) + 1
            opens[alone] = closes[alone - 1] = True
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        hashes = mix((sums[ends] - sums[starts]) * down[starts])
        yield Words(hashes, np.searchsorted(starts, at), start, raw, starts, ends)


def shingle_sets(texts: pa.Array, n: int = 5, separators: bytes = WHITE_SPACE) -> Iterator[np.ndarray]:
    """The distinct n-word shingles of each text, sorted; the whole text if it has fewer words."""
    for run in words(texts, separators):
        hashes, count = run.hashes, len(run.hashes)
        shingles = np.zeros(max(0, count - n + 1), np.uint64)
        for i in range(n):
            shingles = mix(shingles * np.uint64(3) + hashes[i : i + len(shingles)])
        for start, end in zip(run.bounds[:-1].tolist(), run.bounds[1:].tolist(), strict=True):
            if end - start >= n:
                found = np.sort(shingles[start : end - n + 1])
                yield found[np.concatenate([[True], found[1:] != found[:-1]])]
            else:
                whole = np.full(min(1, end - start), end - start, np.uint64)
                for word in hashes[start:end]:
                    whole = mix(whole * np.uint64(5) + word)
                yield whole


def folded(raw: np.ndarray) -> np.ndarray:
    """Bytes with A-Z as a-z."""
    return raw + ((raw >= 65) & (raw <= 90)).astype(np.uint8) * np.uint8(32)


def byte_grams(raw: np.ndarray, n: int, buckets: int) -> np.ndarray:
    """A bucket for the n bytes from each position on; the last n - 1 positions wrap round.

    buckets is a power of two, and n at most 8.
    """
    code = raw.astype(np.uint64)
    for i in range(1, n):
        code = (code << np.uint64(8)) | np.roll(raw, -i)
    code *= np.uint64(0x9E3779B97F4A7C15 + 2 * n)
    return (code >> np.uint64(64 - (buckets.bit_length() - 1))).astype(np.int32)


def inside(offsets: np.ndarray, n: int) -> np.ndarray:
    """For texts at these offsets, 1 where n bytes from a position on lie in one text, else 0."""
    kept = np.ones(int(offsets[-1] - offsets[0]), np.float32)
    over = ((offsets[1:] - offsets[0])[:, None] - np.arange(1, n)).ravel()
    kept[over[over >= 0]] = 0
    return kept

"""Whole batches of texts as one byte array, so that numpy can work on all of them at once.

Spark hands a text column to Python in Arrow batches.  The helpers here read such a
batch as UTF-8 bytes with row offsets, find its words and hash them, without making
a Python object for each text or word.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: White space that ends a word: space, and the control characters 9 to 13.
WHITE = np.zeros(256, dtype=bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
#: ASCII upper case to lower case, every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

PIECE_BYTES = 1 << 22
_HASH_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Jobs that run inside hand texts to Python ``rows`` at a time, which leaves memory for large lookup tables."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document, the same in every run: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def free_name(columns: list[str], name: str) -> str:
    """``name``, or the first of ``name_1, name_2, ...`` that no column has (in any letter case)."""
    taken = {c.lower() for c in columns}
    return next(n for n in (name, *(f"{name}_{i}" for i in range(1, len(taken) + 2))) if n.lower() not in taken)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and the offset where each begins (one more for the end).  Null is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[at[0]:at[-1]], at - at[0]


def pieces(texts: pa.Array, most: int = PIECE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The batch as (bytes, offsets) of consecutive rows, each piece at most ``most`` bytes or one row."""
    data, at = text_bytes(texts)
    first = 0
    while first < len(at) - 1:
        last = max(first + 1, int(np.searchsorted(at, at[first] + most, side="right")) - 1)
        yield data[at[first]:at[last]], at[first:last + 1] - at[first]
        first = last


def lower(data: np.ndarray) -> np.ndarray:
    """Lower case of the ASCII letters and the accented Latin letters from U+00C0 to U+00DE; no byte moves."""
    low = LOWER[data]
    second = np.flatnonzero(data[:-1] == 0xC3) + 1
    value = data[second]
    low[second[(value >= 0x80) & (value <= 0x9E) & (value != 0x97)]] += 32
    return low


def runs(inside: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of each maximal run of marked bytes; a run never crosses from one row to the next."""
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    begins, ends = at[:-1][at[:-1] < len(inside)], at[1:][at[1:] > 0] - 1
    first[begins], last[ends] = inside[begins], inside[ends]
    start = np.flatnonzero(first)
    return start, np.flatnonzero(last) + 1, np.searchsorted(at, start, side="right") - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWER = [_powers(_BASE, _HASH_BYTES + 1), _powers(_BASE_INVERSE, _HASH_BYTES + 1)]


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit polynomial hash of each span of bytes; spans are sorted by start and by end."""
    out, i = np.empty(len(start), dtype=np.uint64), 0
    while i < len(start):
        a = int(start[i])
        j = max(i + 1, int(np.searchsorted(end, a + _HASH_BYTES, side="right")))
        n = int(end[j - 1]) - a
        power, inverse = _POWER if n <= _HASH_BYTES else (_powers(_BASE, n + 1), _powers(_BASE_INVERSE, n + 1))
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum((data[a:a + n].astype(np.uint64) + np.uint64(1)) * power[:n], out=sums[1:])
        out[i:j] = (sums[end[i:j] - a] - sums[start[i:j] - a]) * inverse[start[i:j] - a]
        i = j
    return mix(out)


def n_gram_hashes(words: np.ndarray, row: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of each run of ``n`` words within a row."""
    count = max(0, len(words) - n + 1)
    total = np.zeros(count, dtype=np.uint64)
    for i in range(n):
        total = total * np.uint64(_BASE) + words[i:i + count]
    first = np.flatnonzero(row[:count] == row[n - 1:n - 1 + count]) if count else np.zeros(0, np.int64)
    return mix(total[first]), first

"""Training texts that hold a benchmark's test items, verbatim, edited or paraphrased.

1. Every word n-gram of an item is a seed.  One found in a document marks a window around
   it, as wide as the item allows.  No seed is left out for being common: an edited copy
   may keep only common ones.
2. Windows that share too few words with the item to reach the threshold are passed over;
   this changes no result, since a copy scores at most one for each shared word.
3. Smith-Waterman alignment of the item's words with the window's words scores the copy:
   +1 for an equal word, -0.5 for a changed, added or left-out one, divided by the item's
   length.  An unchanged item scores 1, an item with one word in five replaced about 0.7.

Documents are only scanned, never shuffled.  The benchmark is handed to the tasks in
parts of bounded size, one scan of the documents for each part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm.packed import free_name, lower, n_gram_hashes, pieces, runs, span_hashes, text_bytes
from logtide.sources.tables import read_table

SEED_WORDS = 3
THRESHOLD = 0.5
#: Benchmark text that one scan of the documents looks for.
PART_BYTES = 32 << 20
#: Seeds found, or words looked at, in one go.
BLOCK = 1 << 20
_STEP = 0.5

_LETTER = np.zeros(256, dtype=bool)
_LETTER[48:58] = _LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True


def _words(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, row, start and end byte of each word: letters and digits, letter case set aside."""
    start, end, row = runs(_LETTER[data], at)
    return span_hashes(lower(data), start, end), row, start, end


@dataclass
class _Items:
    """Benchmark items as word hashes, and the seeds that find them, sorted by hash."""

    ids: list
    words: np.ndarray
    at: np.ndarray
    seed: np.ndarray
    seed_item: np.ndarray
    seed_word: np.ndarray

    def __post_init__(self):
        # One bit for each value of a seed's first 24 bits: most n-grams of a text fail this test.
        self.maybe = np.zeros(1 << 24, dtype=bool)
        self.maybe[(self.seed >> np.uint64(40)).astype(np.int64)] = True
        # For each item a small table of its words' last bits, eight to sixteen places a word.
        length = np.diff(self.at)
        size = 8 << np.ceil(np.log2(np.maximum(1, length))).astype(np.int64)
        self.mask, self.table_at = (size - 1).astype(np.uint64), np.cumsum(size) - size
        self.table = np.zeros(int(size.sum()), dtype=bool)
        item = np.repeat(np.arange(len(length)), length)
        self.table[self.table_at[item] + (self.words & self.mask[item]).astype(np.int64)] = True

    def find(self, grams: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All (n-gram number, seed number) with equal hashes, about ``BLOCK`` at a time."""
        near = np.flatnonzero(self.maybe[(grams >> np.uint64(40)).astype(np.int64)])
        low = np.searchsorted(self.seed, grams[near], side="left")
        count = np.searchsorted(self.seed, grams[near], side="right") - low
        near, low, count = near[count > 0], low[count > 0], count[count > 0]
        for some in _blocks(count):
            n = count[some]
            yield np.repeat(near[some], n), np.arange(n.sum()) + np.repeat(low[some] - (np.cumsum(n) - n), n)

    def shared(self, item: np.ndarray, begin: np.ndarray, end: np.ndarray, words: np.ndarray) -> np.ndarray:
        """At least as many as the words from ``begin`` to ``end`` that the item has too."""
        out = np.zeros(len(item), dtype=np.int64)
        for some in _blocks(end - begin):
            n = (end - begin)[some]
            first = np.cumsum(n) - n
            of = np.repeat(item[some], n)
            word = words[np.arange(n.sum()) + np.repeat(begin[some] - first, n)]
            out[some] = np.add.reduceat(self.table[self.table_at[of] + (word & self.mask[of]).astype(np.int64)], first, dtype=np.int64)
        return out


def _blocks(size: np.ndarray) -> Iterator[slice]:
    """Consecutive entries whose sizes add up to about ``BLOCK``, or one larger entry."""
    cuts = np.flatnonzero(np.diff((np.cumsum(size) - size) // BLOCK)) + 1
    return (slice(a, b) for a, b in zip([0, *cuts], [*cuts, len(size)], strict=True) if a < b)


def _item_words(items: list[tuple], n: int) -> _Items:
    data, at = text_bytes(pa.array([text for _, text in items], pa.large_string()))
    words, row, _, _ = _words(data, at)
    grams, first = n_gram_hashes(words, row, n)
    at = np.searchsorted(row, np.arange(len(items) + 1))
    order = np.argsort(grams, kind="stable")
    item = row[first][order]
    return _Items([i for i, _ in items], words, at, grams[order], item, first[order] - at[item])


def _common(item: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """How many of the item's words can be paired with an equal word of each row of ``windows``."""
    known, often = np.unique(item, return_counts=True)
    place = np.minimum(np.searchsorted(known, windows), len(known) - 1)
    row, at = np.nonzero(known[place] == windows)
    count = np.bincount(row * len(known) + place[row, at], minlength=len(windows) * len(known))
    return np.minimum(count.reshape(len(windows), -1), often).sum(axis=1)


def _align(item: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best local alignment of the item with each row of ``windows``: score, first and last word in the window."""
    count, width = windows.shape
    slope = _STEP * np.arange(width + 1)
    score, begin = np.zeros((count, width + 1)), np.tile(np.arange(width + 1), (count, 1))
    best, first, last = np.zeros(count), np.zeros(count, np.int64), np.zeros(count, np.int64)
    rows = np.arange(count)
    for word in item:
        across = score[:, :-1] + np.where(windows == word, 1.0, -_STEP)
        up = score[:, 1:] - _STEP
        now, since = np.zeros_like(score), np.tile(np.arange(width + 1), (count, 1))
        now[:, 1:] = np.maximum(across, up)
        since[:, 1:] = np.where(across >= up, begin[:, :-1], begin[:, 1:])
        # Words left out of the item: the best cell to the left, less a step for each word between.
        reach = np.maximum.accumulate(now + slope, axis=1)
        source = np.maximum.accumulate(np.where(now + slope >= reach, np.arange(width + 1), 0), axis=1)
        now, since = reach - slope, np.take_along_axis(since, source, axis=1)
        fresh = now <= 0
        score, begin = np.where(fresh, 0.0, now), np.where(fresh, np.arange(width + 1), since)
        top = score.argmax(axis=1)
        better = score[rows, top] > best
        best = np.where(better, score[rows, top], best)
        first, last = np.where(better, begin[rows, top], first), np.where(better, top - 1, last)
    return best, first, last


def _matches(items: _Items, n: int, threshold: float, data: np.ndarray, at: np.ndarray) -> list[tuple]:
    """(row, item number, score, start byte, end byte) of the items found in a piece of texts."""
    words, row, start, end = _words(data, at)
    grams, first = n_gram_hashes(words, row, n)
    first_word = np.searchsorted(row, np.arange(len(at)))
    out = []
    for gram, seed in items.find(grams):
        item, of = items.seed_item[seed], row[first[gram]]
        length = items.at[item + 1] - items.at[item]
        begin = first[gram] - items.seed_word[seed]
        pad = np.maximum(2, length // 4)
        # Seeds on nearly the same diagonal belong to one copy; each gets the window around its first one.
        near = np.unique(np.stack([item, of, begin // pad], axis=1), axis=0, return_index=True)[1]
        item, of, length, begin, pad = item[near], of[near], length[near], begin[near] - 2 * pad[near], pad[near]
        shared = items.shared(item, np.maximum(begin, first_word[of]), np.minimum(begin + length + 4 * pad, first_word[of + 1]), words)
        near = np.flatnonzero(shared / length >= threshold)
        for some in np.split(near, np.flatnonzero(np.diff(item[near])) + 1) if len(near) else []:
            i = item[some[0]]
            wide = int(length[some[0]] + 4 * pad[some[0]])
            for some in np.array_split(some, -(-len(some) // 512)):
                where = begin[some][:, None] + np.arange(wide)
                inside = (where >= first_word[of[some]][:, None]) & (where < first_word[of[some] + 1][:, None])
                windows = np.where(inside, words[np.clip(where, 0, len(words) - 1)], np.uint64(0))
                item_words = items.words[items.at[i]:items.at[i + 1]]
                enough = _common(item_words, windows) / len(item_words) >= threshold
                if not enough.any():
                    continue
                some, where = some[enough], where[enough]
                best, a, b = _align(item_words, windows[enough])
                best = best / len(item_words)
                for k in np.flatnonzero(best >= threshold):
                    text = of[some[k]]
                    out.append((int(text), int(i), float(best[k]), int(start[where[k, a[k]]] - at[text]),
                                int(end[where[k, b[k]]] - at[text])))
    return out


def contamination(documents: DataFrame, benchmark: DataFrame, *, seed_words: int = SEED_WORDS,
                  threshold: float = THRESHOLD, part_bytes: int = PART_BYTES) -> Column:
    """A column for ``documents``: the benchmark items in ``text``, as an array of ``item_id, score, start, end``.

    ``start`` and ``end`` are byte offsets of the copy in the UTF-8 text; an item that
    occurs twice is listed with its best copy.  Items with fewer than ``seed_words``
    words are too short to tell a copy from common speech and are never reported; null
    and empty texts hold no item.  ``item_id`` is text, null for an item without an id.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts, found = int(size // part_bytes) + 1, []
    for part in range(parts):
        chosen = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part)
        rows = chosen.select(F.col("item_id").cast("string"), "text").where("text is not null").distinct().collect()
        items = _item_words([tuple(r) for r in sorted(rows, key=str)], seed_words)
        found.append(_column(items, seed_words, threshold)(F.col("text")))
    return F.concat(*found)


def _column(items: _Items, n: int, threshold: float):
    @F.arrow_udf("array<struct<item_id string, score double, start long, end long>>")
    def look(texts: pa.Array) -> pa.Array:
        out = []
        for data, at in pieces(texts):
            best: list[dict] = [{} for _ in range(len(at) - 1)]
            for row, item, score, start, end in _matches(items, n, threshold, data, at):
                if item not in best[row] or best[row][item]["score"] < score:
                    best[row][item] = {"item_id": items.ids[item], "score": score, "start": start, "end": end}
            out += [[b[i] for i in sorted(b)] for b in best]
        return pa.array(out, pa.list_(pa.struct(
            [("item_id", pa.string()), ("score", pa.float64()), ("start", pa.int64()), ("end", pa.int64())])))

    return look


def clean_documents(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows of ``documents`` that hold no benchmark item, all columns unchanged."""
    name = free_name(documents.columns, "matches")
    return documents.withColumn(name, contamination(documents, benchmark, **options)).where(F.size(name) == 0).drop(name)


def benchmark_copies(spark: SparkSession, root: str) -> DataFrame:
    """One row for each document and benchmark item it holds: ``doc_id, item_id, score, start, end``."""
    documents, benchmark = read_table(spark, root, "documents"), read_table(spark, root, "benchmark")
    found = documents.select("doc_id", F.explode(contamination(documents, benchmark)).alias("m"))
    return found.select("doc_id", F.col("m.item_id").cast("long").alias("item_id"), "m.score", "m.start", "m.end")

"""Probability of texts under a context-tree weighting model of their bytes, beside a word-count baseline.

The model predicts each byte from the five before it.  A byte is decomposed into eight
binary decisions, and for each decision a tree of contexts, none to five bytes deep, mixes
the Krichevsky-Trofimov estimates of all depths with the weights that the training texts
give them.  Such a prediction depends on the last five bytes and the next one alone, so
the corpus is reduced to counts of six-byte strings.

The tree is built from its leaves up in three stages, each spread over the tasks by the
contexts at its top.  A stage works on whole subtrees and hands one summary for each
context and byte on to the next, so no task ever holds more than the strings that share
three bytes of context.

One pass over the texts then reads their scores.  The most frequent strings and words
are looked up in tables of fixed size; the rare rest is joined as rows.  So the memory of
the driver and of each task stays the same however large the corpus is.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm.packed import LOWER, WHITE, fold, pieces, runs, small_batches, span_hashes
from logtide.session import materialize
from logtide.sources.tables import read_table

#: Bytes of context.  Each more lowers the code length and about triples the strings.
DEPTH = 5
#: Depths of the contexts that each stage mixes, deepest first.
STAGES = ((5, 3), (2, 1), (0, 0))
#: Six-byte strings in the lookup table: about 100 MB in the driver and in each task.
TABLE_STRINGS = 2_000_000
#: Words in the lookup table for the baseline.
TABLE_WORDS = 200_000
#: Rows that a stage works on at a time, if no single subtree is larger.
STAGE_ROWS = 1 << 18
#: Summaries up to this many rows (of about 150 bytes) are broadcast to the strings.
BROADCAST_SUMMARIES = 400_000
#: Bytes of text that a task works on at a time; a longer text is worked on whole.
PIECE = 1 << 19


class _Lookup:
    """Values of 64-bit keys in arrays that numpy can search at once: each key lies in the first table with room."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.tables, turn = [], 0
        while len(keys) or not self.tables:
            bits, factor = max(4, int(len(keys)).bit_length()), np.uint64(0x9E3779B97F4A7C15 + 2 * turn)
            slot = ((keys * factor) >> np.uint64(64 - bits)).astype(np.int64)
            owner = np.full(1 << bits, -1, np.int64)
            owner[slot] = np.arange(len(keys))
            held = np.where(owner >= 0, owner, 0)
            self.tables.append((factor, np.uint64(64 - bits), keys[held] if len(keys) else np.zeros(1 << bits, np.uint64),
                                np.where(owner >= 0, values[held], np.nan) if len(keys) else np.full(1 << bits, np.nan)))
            left = owner[slot] != np.arange(len(keys))
            keys, values, turn = keys[left], values[left], turn + 1

    def of(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, or not-a-number."""
        out, open_ = np.full(len(keys), np.nan), None
        for factor, shift, held, values in self.tables:
            some = keys if open_ is None else keys[open_]
            slot = ((some * factor) >> shift).astype(np.int64)
            found = np.where(held[slot] == some, values[slot], np.nan)
            if open_ is None:
                out, open_ = found, np.flatnonzero(np.isnan(found))
            else:
                out[open_] = found
                open_ = open_[np.isnan(found)]
        return out


def _strings(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the ``DEPTH`` before it as one number, and its row.  A text begins after and ends with zero bytes."""
    row = np.repeat(np.arange(len(at) - 1), np.diff(at))
    padded = np.zeros(len(data) + (DEPTH + 1) * (len(at) - 1), dtype=np.uint64)
    padded[np.arange(len(data)) + (DEPTH + 1) * row + DEPTH] = data
    code = np.zeros(len(padded) - DEPTH, dtype=np.uint64)
    for i in range(DEPTH + 1):
        code = (code << np.uint64(8)) | padded[i:i + len(code)]
    size = np.diff(at) + 1
    first = at[:-1] + (DEPTH + 1) * np.arange(len(size))
    row = np.repeat(np.arange(len(size)), size)
    return code[np.arange(len(row)) + np.repeat(first - (np.cumsum(size) - size), size)], row


def _words(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    start, end, row = runs(~WHITE[data], at)
    return span_hashes(LOWER[data], start, end) >> np.uint64(1), row


def _counts(cut):
    """Per task: how often each string or word occurs in training texts, 0 for those in held-out texts only."""

    def merge(parts):
        keys, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
        keys, place = np.unique(keys, return_inverse=True)
        return keys, np.bincount(place, weights=counts, minlength=len(keys))

    def run(batches):
        parts = []
        for batch in batches:
            train, done = batch.column("train").to_numpy(zero_copy_only=False).astype(np.uint64), 0
            for data, at in pieces(batch.column("text"), PIECE):
                keys, row = cut(data, at)
                # The lowest bit tells training texts apart, so that one plain sort counts everything.
                marked = np.sort((keys << np.uint64(1)) | train[done + row])
                first = np.flatnonzero(np.append(len(marked) > 0, (marked[1:] ^ marked[:-1]) > 1))
                parts.append((marked[first] >> np.uint64(1), np.add.reduceat((marked & np.uint64(1)).astype(np.int64), first)
                              if len(first) else first))
                done += len(at) - 1
                if sum(len(k) for k, _ in parts) > 1_000_000:
                    parts = [merge(parts)]
                    if len(parts[0][0]) > 500_000:  # hand on what has gathered rather than let it grow
                        yield _pairs(*parts.pop())
        if parts:
            yield _pairs(*merge(parts))

    return run


def _pairs(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts.astype(np.int64))], ["key", "n"])


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural logarithm of the gamma function by Stirling's series, moved up by eight."""
    shift = sum(np.log(x + i) for i in range(8))
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3) - shift


def _levels(code: np.ndarray, n: np.ndarray, deeper: np.ndarray | None, deepest: int, top: int) -> tuple[np.ndarray, ...]:
    """Mix the contexts of ``deepest`` to ``top`` bytes for rows that hold whole subtrees.

    ``code`` is a row's context and, as its last byte, the one to predict; ``n`` is its count.
    For each of the eight decisions, the chance of the row's byte is ``own`` plus ``rest``
    times its chance under still deeper contexts.  ``above`` is the weight of each top
    node, on one row of the node and 0 on the others, so that sums over rows are sums over
    nodes; ``deeper`` is the same from the stage below, or nothing at the leaves.
    """
    own, rest, above = (np.zeros((len(code), 8)) for _ in range(3))
    for bit in range(8):
        ones = ((code >> np.uint64(7 - bit)) & np.uint64(1)).astype(float)
        begun = (code & np.uint64(255)) >> np.uint64(8 - bit)
        chance, left, below = np.zeros(len(code)), np.ones(len(code)), None if deeper is None else deeper[:, bit]
        for depth in range(deepest, top - 1, -1):
            context = (code >> np.uint64(8)) & np.uint64((1 << 8 * depth) - 1)
            _, one, node = np.unique((context << np.uint64(8)) | begun, return_index=True, return_inverse=True)
            set_, all_ = np.bincount(node, weights=n * ones), np.bincount(node, weights=n)
            estimate = (np.where(ones > 0, set_[node], (all_ - set_)[node]) + 0.5) / (all_[node] + 1)
            weight = _log_gamma(set_ + 0.5) + _log_gamma(all_ - set_ + 0.5) - _log_gamma(all_ + 1) - math.log(math.pi)
            if below is None:
                chance, left = estimate, np.zeros(len(code))
            else:
                # Weight of this depth's own estimate against all that lies deeper.
                under = np.bincount(node, weights=below)
                share = 1 / (1 + np.exp(np.clip(under - weight, -700, 700)))[node]
                chance, left = share * estimate + (1 - share) * chance, (1 - share) * left
                weight = np.logaddexp(weight, under) - math.log(2)
            below = np.zeros(len(code))
            below[one] = weight
        own[:, bit], rest[:, bit], above[:, bit] = chance, left, below
    return own, rest, above


def _whole_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by ``subtree`` in tables of about ``STAGE_ROWS``; no subtree is divided."""
    held, size, enough = [], 0, STAGE_ROWS
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= enough:
            table = pa.Table.from_batches(held)
            subtree = table["subtree"].to_numpy()
            last = int(np.searchsorted(subtree, subtree[-1]))
            if last:
                yield table.slice(0, last)
            held, size = table.slice(last).to_batches(), size - last
            enough = max(STAGE_ROWS, 2 * size)
    if size:
        yield pa.Table.from_batches(held)


def _arrays(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(0, values.size + 1, 8), pa.int32()), pa.array(values.ravel()))


def _stage(deepest: int, top: int):
    """Chances of all rows under these depths, and with ``summary`` set, what the next stage needs of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_subtrees(batches):
            code, n = table["key"].to_numpy().view(np.uint64), table["n"].to_numpy()
            deeper = None
            if deepest < DEPTH:
                deeper = table["deeper"].combine_chunks().flatten().to_numpy().reshape(-1, 8)
            own, rest, above = _levels(code, n, deeper, deepest, top)
            yield rows(code, n, own, pa.nulls(len(n), pa.list_(pa.float64())) if deeper is None else _arrays(rest), False)
            if top:
                keys, place = np.unique(code & np.uint64((1 << 8 * top) - 1), return_inverse=True)
                sums = np.stack([np.bincount(place, weights=above[:, bit]) for bit in range(8)], axis=1)
                count = np.zeros(len(keys), np.int64)
                np.add.at(count, place, n)
                yield rows(keys, count, sums, pa.nulls(len(keys), pa.list_(pa.float64())), True)

    def rows(keys: np.ndarray, n: np.ndarray, own: np.ndarray, rest: pa.Array, summary: bool) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n), _arrays(own), rest,
                                           pa.array(np.full(len(keys), summary))], ["key", "n", "own", "rest", "summary"])

    return run


def _low_bytes(key: str, count: int) -> Column:
    return F.col(key).bitwiseAND(F.lit((1 << 8 * count) - 1))


def tree_predictions(strings: DataFrame) -> DataFrame:
    """``key, n, value``: the decimal logarithm of each string's last byte after the others, under the weighted tree.

    ``strings`` has the ``key`` of each string, its bytes as one number, and training counts
    ``n``, which are summed where a string has several rows.
    """
    done, rows = [], strings.select("key", "n")
    for deepest, top in STAGES:
        # One shuffle serves the sums and the subtrees: rows of a string agree in their subtree.
        rows = rows.withColumn("subtree", F.shiftright("key", 8).bitwiseAND(F.lit((1 << 8 * top) - 1))).repartition("subtree")
        sums = [F.sum("n").alias("n")]
        if done:
            sums.append(F.array(*(F.sum(F.col("deeper")[bit]) for bit in range(8))).alias("deeper"))
        rows = rows.groupBy("subtree", "key").agg(*sums).sortWithinPartitions("subtree")
        done.append(materialize(rows.mapInArrow(
            _stage(deepest, top), "key long, n long, own array<double>, rest array<double>, summary boolean")))
        rows = done[-1].where("summary").select("key", "n", F.col("own").alias("deeper"))

    # From the root down, what the shallower contexts say of a byte is put before the deeper ones.
    upper = F.broadcast(done.pop().select(F.col("key").alias("upper"), F.col("own").alias("first"), F.col("rest").alias("then")))
    for (_, top), stage in zip(STAGES[-2::-1], reversed(done), strict=True):
        mixed = stage.where("not summary").withColumn("upper", _low_bytes("key", top)).join(upper, "upper")
        chances = [F.col("first")[bit] + F.col("then")[bit] * F.col("own")[bit] for bit in range(8)]
        if top == STAGES[0][1]:
            return mixed.select("key", "n", sum((F.log10(c) for c in chances[1:]), F.log10(chances[0])).alias("value"))
        upper = materialize(mixed.select(F.col("key").alias("upper"), F.array(*chances).alias("first"), F.array(
            *(F.col("then")[bit] * F.col("rest")[bit] for bit in range(8))).alias("then")))
        if upper.count() <= BROADCAST_SUMMARIES:
            upper = F.broadcast(upper)
    raise AssertionError("the first stage ends the loop")


def _score(strings: _Lookup, words: _Lookup):
    """Of each text: its score and baseline as far as the tables go, and the strings and words that they lack.

    Both stand in one list, strings as negative numbers (see ``_rare_string``).
    """

    def run(texts: pa.Array) -> pa.Array:
        out: list[list] = [[] for _ in range(5)]
        for data, at in pieces(texts, PIECE):
            rows = len(at) - 1
            code, row = _strings(data, at)
            found = strings.of(code)
            lacking = np.isnan(found)
            out[0].append(np.bincount(row, weights=np.where(lacking, 0, found), minlength=rows))
            rare, of = [-1 - code[lacking].view(np.int64)], [row[lacking]]
            word, row = _words(data, at)
            found = words.of(word)
            lacking = np.isnan(found)
            out[1].append(np.bincount(row, minlength=rows))
            out[2].append(np.bincount(row[~lacking], minlength=rows))
            out[3].append(np.bincount(row[~lacking], weights=found[~lacking], minlength=rows))
            rare, of = np.concatenate([*rare, word[lacking].view(np.int64)]), np.concatenate([*of, row[lacking]])
            rare = rare[np.argsort(of, kind="stable")]
            out[4] += np.split(rare, np.cumsum(np.bincount(of, minlength=rows))[:-1])
        whole = [np.concatenate(x) if x else np.zeros(0) for x in out[:4]]
        return pa.StructArray.from_arrays(
            [pa.array(whole[0], pa.float64()), pa.array(whole[1].astype(np.int64)), pa.array(whole[2].astype(np.int64)),
             pa.array(whole[3], pa.float64()), pa.array(out[4], pa.list_(pa.int64()))],
            ["score", "words", "known", "logs", "rare"])

    return run


def _rare_string(key: Column) -> Column:
    return F.lit(-1) - key


def _frequent(counts: DataFrame, most: int) -> Column:
    """A condition that holds for the most frequent rows of ``counts``, at most ``most`` of them.

    Counts are told apart in steps of about a tenth, so that the driver sees a few hundred of them at any size.
    """
    level = F.floor(F.log2(F.col("n") + 1) * 8)
    least, total = 1 << 10, 0
    for step, some in sorted(map(tuple, counts.groupBy(level).count().collect()), reverse=True):
        total += some
        if total > most:
            break
        least = step
    return level >= least


def _table(rows: DataFrame) -> _Lookup:
    """A lookup of ``key, value`` rows whose number the caller has bounded."""
    parts = [(np.asarray(b.column(0)).view(np.uint64), np.asarray(b.column(1), float)) for b in rows.select("key", "value").toArrow().to_batches()]
    keys, values = (np.concatenate(x) for x in zip(*parts, strict=True)) if parts else (np.zeros(0, np.uint64), np.zeros(0))
    return _Lookup(keys, values)


def score_texts(documents: DataFrame, train: Column, **options) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``documents``.

    ``train`` is a condition that picks the texts to learn from.  ``score`` is the decimal
    logarithm of the text's probability under the context tree, its end included;
    ``base_score`` that of its words, and one end, under counts with one added.  Null texts
    count as empty.  Without training texts every bit is a coin toss.
    """
    with small_batches(documents.sparkSession):
        return _score_texts(documents, train, **options)


def _score_texts(documents: DataFrame, train: Column, *, table_strings: int = TABLE_STRINGS, table_words: int = TABLE_WORDS) -> DataFrame:
    texts = documents.select("doc_id", "text", F.coalesce(train, F.lit(False)).alias("train"))
    counted = texts.select("text", "train")
    model = materialize(tree_predictions(counted.mapInArrow(_counts(_strings), "key long, n long")))
    words = materialize(counted.mapInArrow(_counts(_words), "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
                        .where("n > 0").withColumn("value", F.log10(F.col("n") + 1)))
    ends = counted.where("train").count()
    sizes = words.agg(F.count("*"), F.sum("n")).first()
    kinds, tokens = sizes[0] + (ends > 0), (sizes[1] or 0) + ends

    often, common = _frequent(model, table_strings), _frequent(words, table_words)
    look = F.arrow_udf(_score(_table(model.where(often)), _table(words.where(common))),
                       "struct<score double, words long, known long, logs double, rare array<long>>")
    scored = materialize(texts.select("doc_id", look("text").alias("found")).select("doc_id", "found.*")
                         .withColumn("row", F.monotonically_increasing_id()))
    zero = F.lit(0.0)
    others = (model.where(~often).select(_rare_string(F.col("key")).alias("key"), F.col("value").alias("score"),
                                         F.lit(0).alias("known"), zero.alias("logs"))
              .union(words.where(~common).select("key", zero, F.lit(1), "value")))
    rare = (scored.select("row", F.explode("rare").alias("key")).join(others, "key").groupBy("row")
            .agg(F.sum("score").alias("more_score"), F.sum("known").alias("more_known"), F.sum("logs").alias("more_logs")))
    known = F.col("known") + F.coalesce("more_known", F.lit(0))
    logs = F.col("logs") + F.coalesce("more_logs", zero) + math.log10(ends + 1)
    return scored.join(rare, "row", "left").select(
        "doc_id", (F.col("words") + 1).alias("n_tokens"), (known + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (logs - (F.col("words") + 1) * math.log10(tokens + kinds + 1)).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", zero)).alias("score"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability of every document; six folds of seven train, ``held_out`` marks the one with remainder 2."""
    held_out = F.coalesce(fold(F.col("doc_id"), 7) == 2, F.lit(False))
    scored = score_texts(read_table(spark, root, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

"""Near-duplicate texts by SimHash fingerprints and multi-index hashing.

A fingerprint has one bit for each of 64 bits of the shingles' hashes: 1 where over
half of the hashes have it set.  Two texts are linked when their fingerprints differ
in at most three bits.  The search is exact:

1. Copies share a fingerprint, so only distinct fingerprints are compared.
2. A fingerprint is indexed under its two 32-bit halves.  Where two fingerprints differ
   in at most three bits, one of their halves differs in at most one bit.  Each
   fingerprint therefore looks up, for each half, the half itself and every value that
   has one more bit set; of two halves one bit apart, exactly one finds the other.
3. Whole fingerprints that meet under a key are compared, and each group of linked ones
   is passed on as a star around its smallest, not as all its pairs.

Keys that very many fingerprints share are dealt over a grid of cells, so that each
pair still meets once and no task holds all of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm.graph import components
from logtide.llm.packed import free_name
from logtide.session import materialize
from logtide.sources.tables import read_table

SHINGLE_WORDS = 3
MOST_BITS = 3
#: Fingerprints under one key that one task compares with each other; more are dealt over several.
CELL = 4096

_FOLD = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def _fingerprint(text: str | None, n: int) -> int:
    words = (text or "").encode().translate(_FOLD).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    n = min(n, len(words))
    starts = [0, *(ends[:len(words) - n] + 1).tolist()]
    of, seed = xxhash.xxh64_intdigest, 42
    hashes = np.array([of(joined[a:b], seed) for a, b in zip(starts, ends[n - 1:].tolist(), strict=True)], dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 1 << 16):
        counts += np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text's word shingles as a signed 64-bit number; 0 for a text without words."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        found = [_fingerprint(t.as_py(), shingle_words) for t in texts]
        return pa.array(np.array(found, dtype=np.uint64).view(np.int64), pa.int64())

    return of(text)


def _stars(index: np.ndarray, ball: np.ndarray, most_bits: int) -> list[tuple[int, int]]:
    """Links between two sets of fingerprints within ``most_bits``, each connected group as a star."""
    nodes, at = np.unique(np.concatenate([index, ball]), return_inverse=True)
    label, ball_at = np.arange(len(nodes)), at[len(index):]
    for i, value in zip(at[:len(index)], index, strict=True):
        near = ball_at[np.bitwise_count(ball ^ value) <= most_bits]
        labels = np.unique(label[np.append(near, i)])
        if len(labels) > 1:
            label[np.isin(label, labels)] = labels[0]
    own = np.flatnonzero(label != np.arange(len(nodes)))
    return list(zip(nodes[own].view(np.int64).tolist(), nodes[label[own]].view(np.int64).tolist(), strict=True))


def _meet(most_bits: int):
    """Compare the fingerprints of each cell; cells arrive sorted, and may go on in the next batch."""
    kind = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def compare(key, cell, value, indexed):
        edge = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (cell[1:] != cell[:-1])))
        ends = np.append(edge[1:], len(key))
        # Cells where nothing but one fingerprint meets itself need no comparison.
        other = np.add.reduceat(value != np.repeat(value[edge], ends - edge), edge) > 0
        links = []
        for a, b in zip(edge[other], ends[other], strict=True):
            own = indexed[a:b]
            if own.any() and not own.all():
                links += _stars(value[a:b][own], value[a:b][~own], most_bits)
        a, b = zip(*links, strict=True) if links else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], schema=kind)

    def run(batches):
        rest = None
        for batch in batches:
            now = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(4)]
            now[2] = now[2].view(np.uint64)
            if rest is not None:
                now = [np.concatenate(x) for x in zip(rest, now, strict=True)]
            if not len(now[0]):
                continue
            last = (now[0] != now[0][-1]) | (now[1] != now[1][-1])
            cut = int(np.flatnonzero(last)[-1]) + 1 if last.any() else 0
            rest = [x[cut:] for x in now]
            if cut:
                yield compare(*(x[:cut] for x in now))
        if rest is not None and len(rest[0]):
            yield compare(*rest)

    return run


def linked_fingerprints(prints: DataFrame, *, most_bits: int = MOST_BITS, cell: int = CELL) -> DataFrame:
    """Links ``a, b`` between the distinct fingerprints of ``prints`` that differ in at most ``most_bits`` (up to 3).

    The links connect exactly what all close pairs would connect, with fewer rows.
    """
    if not 0 <= most_bits <= 3:
        raise ValueError("the two-half index finds distances of 0 to 3 bits")
    half = F.explode(F.array(*(F.struct(F.lit(i).alias("half"), F.shiftrightunsigned("print", 32 * i)
                                        .bitwiseAND(F.lit(0xFFFFFFFF)).alias("value")) for i in (0, 1))))
    halves = prints.select("print", half.alias("h")).select("print", "h.half", "h.value")
    ball = "concat(array(value), filter(transform(sequence(0, 31), b -> value | shiftleft(1L, b)), v -> v != value))"

    # A key is hot when values with many fingerprints look it up; the others stay within about two cells.
    often = halves.groupBy("half", "value").count().where(F.col("count") > cell // 34)
    hot = materialize(often.select("half", "count", F.explode(F.expr(ball)).alias("value"))
                      .groupBy("half", "value").agg(F.sum("count").alias("n")).where(F.col("n") > cell)
                      .select("half", "value", F.ceil(F.col("n") / cell).cast("int").alias("grid")))
    indexed = halves.select("half", "value", "print", F.lit(True).alias("indexed"))
    asked = halves.select("half", F.explode(F.expr(ball)).alias("value"), "print", F.lit(False).alias("indexed"))
    rows = indexed.union(asked)
    if hot.isEmpty():
        rows = rows.withColumn("cell", F.lit(0))
    else:
        grid = F.coalesce("grid", F.lit(1))
        own = F.pmod(F.xxhash64("print"), grid).cast("int")
        steps = F.sequence(F.lit(0), grid - 1)
        cells = F.when(F.col("indexed"), F.transform(steps, lambda j: own * grid + j)).otherwise(
            F.transform(steps, lambda i: i * grid + own))
        rows = rows.join(hot, ["half", "value"], "left").withColumn("cell", F.explode(cells))
    key = F.col("value").bitwiseOR(F.shiftleft(F.col("half").cast("long"), 32))
    return (rows.select(key.alias("key"), "cell", "print", "indexed").repartition("key", "cell")
            .sortWithinPartitions("key", "cell").mapInArrow(_meet(most_bits), "a long, b long"))


def near_duplicates(documents: DataFrame, *, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS,
                    key: str = "doc_id") -> DataFrame:
    """``key, fingerprint (long), component_id`` for every row of ``documents``.

    ``component_id`` is the smallest key that a row reaches over links (null only if
    all keys there are null).  Texts without words have fingerprint 0 and link like any other.
    """
    prints = materialize(documents.select(F.col(key).alias("id"), fingerprint(F.col("text"), shingle_words)
                                          .alias("print")))
    distinct = materialize(prints.groupBy("print").agg(F.min("id").alias("least")))
    groups = components(linked_fingerprints(distinct, most_bits=most_bits))
    of_group = distinct.join(groups.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "least", F.coalesce("component", "print").alias("component"))
    smallest = of_group.groupBy("component").agg(F.min("least").alias("component_id"))
    found = of_group.join(smallest, "component").select("print", "component_id")
    return prints.join(found, "print").select(F.col("id").alias(key), F.col("print").alias("fingerprint"),
                                              "component_id")


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """``documents`` with one row of each group that ``near_duplicates`` links, all columns unchanged.

    Rows are told apart by their place in the input, so ids may repeat or be null.
    ``documents`` must be a stored table or another input that Spark reads alike each time.
    """
    row = free_name(documents.columns, "_row")
    numbered = documents.withColumn(row, F.monotonically_increasing_id())
    found = near_duplicates(numbered, key=row, **options)
    return numbered.join(found.where(F.col(row) != F.col("component_id")).select(row), row, "left_anti").drop(row)


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """``doc_id, fingerprint (16 hexadecimal digits), component_id`` of every document."""
    return near_duplicates(read_table(spark, root, "documents")).withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))

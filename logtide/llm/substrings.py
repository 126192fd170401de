"""Long passages that occur more than once, removed byte by byte: distributed suffix sorting.

A byte goes when a string of ``length`` bytes that covers it starts anywhere else too.
Each such window is a suffix cut at ``length`` bytes, and equal windows are neighbours in
suffix order.  Sorting all suffixes of a corpus in one place is out of the question, so
they are dealt into groups that can be sorted apart:

1. Every window is named after the least hash of the short strings inside it.  Equal
   windows have equal names, and neighbouring windows mostly share one, so a text
   becomes a few segments, each a run of windows with one name.
2. Segments that are equal as a whole are settled by counting them.  This settles most
   copies, without moving their text.
3. Where different segments share a name, their windows are sorted deep-shallow: multikey
   quicksort by eight-byte words down to a shallow depth, then blind tries, which look at
   the places where suffixes branch and skip what they share, for the groups with long
   common prefixes.
4. Names with very many different segments, around passages that everyone quotes, have
   their windows counted one by one, spread over all tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.functions.text import decode_utf8
from logtide.llm.packed import _BASE, _BASE_INVERSE, _powers, free_name, mix, pieces, text_bytes
from logtide.session import materialize
from logtide.sources.tables import read_table

LENGTH = 400
#: Bytes of the short strings whose least hash names a window, at most half the length.
GRAM = 64
#: Multikey quicksort goes down to this depth; blind tries do the rest.
SHALLOW = 32
#: Different segments of one name that one task sorts, about 2 MB of text; names with more are counted window by window.
GROUP = 4096
#: Bytes of text that a task works on at a time; a longer text is worked on whole.
PIECE = 1 << 21
#: Size of the filter that keeps segments at home whose name has no second segment (false hits cost time only).
FILTER_BITS = 1 << 27
_BUCKET_BITS = 32768


class _Hashes:
    """Hashes of any stretch of a byte array in constant time."""

    def __init__(self, data: np.ndarray):
        self.inverse = _powers(_BASE_INVERSE, len(data) + 1)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data) + 1)[:-1], out=self.sums[1:])

    def of(self, start, end):
        return (self.sums[end] - self.sums[start]) * self.inverse[start]


def _segments(data: np.ndarray, at: np.ndarray, length: int, gram: int):
    """Name, hash, first window, number of windows and foldedness of each segment.

    Windows never cross from text to text.  Only folded segments, where the string that
    gives the name occurs near both ends, can hold one window twice.
    """
    windows, width = len(data) - length + 1, length - gram + 1
    if windows <= 0:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2 + (np.zeros(0, bool),)
    hashes = _Hashes(data)
    place = np.arange(len(data) - gram + 1)
    short = mix(hashes.of(place, place + gram))
    # Least value of every ``width`` neighbours: the rest of one strip and the beginning of the next.
    strips = np.concatenate([short, np.full(-len(short) % width, 2**64 - 1, np.uint64)]).reshape(-1, width)
    begun = np.minimum.accumulate(strips, axis=1).ravel()[width - 1:width - 1 + windows]
    rest = np.minimum.accumulate(strips[:, ::-1], axis=1)[:, ::-1].ravel()[:windows]
    name = np.minimum(begun, rest)
    inside = np.ones(windows + 1, dtype=bool)
    inside[-1] = False
    for edge in at[1:-1]:
        inside[max(0, edge - length + 1):edge] = False
    edges = np.ones(windows + 1, dtype=bool)
    edges[1:-1] = (name[1:] != name[:-1]) | (inside[1:-1] != inside[:-2])
    edges[at[:-1][at[:-1] < windows]] = True
    edges = np.flatnonzero(edges)
    start, end = edges[:-1][inside[edges[:-1]]], edges[1:][inside[edges[:-1]]]
    whole = mix(hashes.of(start, end - 1 + length) + (end - start).astype(np.uint64))
    # A repeat within a segment has a period, so its naming string begins before the segment's
    # last window does, and another one lies beyond what the first window sees.
    early = np.append(np.flatnonzero(short[:windows] == name), len(data))
    late = np.append(-1, np.flatnonzero(short[width - 1:] == name) + width - 1)
    first = early[np.searchsorted(early, start)]
    last = late[np.searchsorted(late, end + width - 2, side="right") - 1]
    folded = (first < end) & (last >= start + width - 1) & (first != last)
    return name[start], whole, start, end - start, folded


def _repeated(data: np.ndarray, start: np.ndarray, group: np.ndarray, length: int) -> np.ndarray:
    """Which windows (``length`` bytes from ``start``) equal another of their group: deep-shallow sorting."""
    repeated, live = np.zeros(len(start), dtype=bool), np.arange(len(start))
    words = np.lib.stride_tricks.sliding_window_view(np.append(data, np.zeros(8, np.uint8)), 8)

    def classes(keys: tuple[np.ndarray, ...], live: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort by ``keys``, number the classes of equal ones, and drop those that stand alone."""
        order = np.lexsort(keys[::-1])
        new = np.append(True, np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)) if len(order) else order
        number = np.cumsum(new) - 1
        several = np.bincount(number, minlength=1)[number] > 1 if len(order) else np.zeros(0, bool)
        return live[order][several], number[several]

    live, kind = classes((group,), live)
    for depth in range(0, min(SHALLOW, length - 7), 8):
        word = np.ascontiguousarray(words[start[live] + depth]).view(">u8").ravel().astype(np.uint64)
        live, kind = classes((kind, word), live)
    hashes = _Hashes(data)
    while len(live):
        # The first suffix of each class is the path of its trie; the others branch off where they differ from it.
        first = np.append(True, kind[1:] != kind[:-1])
        path = live[first][np.cumsum(first) - 1]
        a, b = start[live], start[path]
        same = hashes.of(a, a + length) == hashes.of(b, b + length)
        equal = same & ~first
        repeated[live[equal]] = repeated[path[equal]] = True
        live, kind, a, b = live[~same], kind[~same], a[~same], b[~same]
        low, high = np.zeros(len(live), np.int64), np.full(len(live), length - 1, np.int64)
        while (low < high).any():
            middle = (low + high + 1) // 2
            common = hashes.of(a, a + middle) == hashes.of(b, b + middle)
            low, high = np.where(common, middle, low), np.where(common, high, middle - 1)
        live, kind = classes((kind, low, data[a + low]), live)
    return repeated


def _runs(marked: np.ndarray, at: np.ndarray) -> list[list[dict]]:
    """For each slice ``at[i]:at[i + 1]`` of the marks, its runs of marked windows as first and last."""
    out = []
    for a, b in zip(at[:-1], at[1:], strict=True):
        edge = np.flatnonzero(np.diff(np.concatenate([[0], marked[a:b].astype(np.int8), [0]])))
        out.append([{"first": int(x), "last": int(y) - 1} for x, y in zip(edge[::2], edge[1::2], strict=True)])
    return out


def _sort_names(length: int):
    """Sort the windows of all segments that share a name; segments arrive sorted by name."""
    kind = pa.schema([("name", pa.int64()), ("whole", pa.int64()),
                      ("found", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())])))])

    def compare(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        data, at = text_bytes(table["bytes"].combine_chunks().cast(pa.large_binary()).view(pa.large_string())
                              if table.num_rows else pa.array([], pa.large_string()))
        count = np.diff(at) - length + 1
        row = np.repeat(np.arange(len(count)), count)
        window = np.concatenate([[0], np.cumsum(count)])
        start = at[:-1][row] + np.arange(len(row)) - window[:-1][row]
        marked = _repeated(data, start, table["name"].to_numpy()[row], length)
        out = pa.RecordBatch.from_arrays([table["name"].combine_chunks(), table["whole"].combine_chunks(),
                                          pa.array(_runs(marked, window), kind.field("found").type)], schema=kind)
        return out.filter(pa.array([len(x) > 0 for x in out["found"]], pa.bool_()))

    def run(batches):
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]) if rest is not None else table
            names = table["name"].to_numpy()
            other = np.flatnonzero(names != names[-1]) if len(names) else []
            cut = int(other[-1]) + 1 if len(other) else 0
            rest = table.slice(cut)
            for first in range(0, cut, 2048):  # whole names, a few thousand segments at a time
                begin = 0 if not first else int(np.searchsorted(names[:cut], names[first - 1], side="right"))
                end = cut if first + 2048 >= cut else int(np.searchsorted(names[:cut], names[first + 2047], side="right"))
                if begin < end:
                    yield compare(table.slice(begin, end - begin))
        if rest is not None and rest.num_rows:
            yield compare(rest)

    return run


def _scan(length: int, gram: int, wanted: np.ndarray | None):
    """Segments of each text; with a filter of names, the bytes of those that pass it."""

    def run(batches):
        for batch in batches:
            done = 0
            for data, at in pieces(batch.column("text"), PIECE):
                name, whole, start, count, folded = _segments(data, at, length, gram)
                arrays = [name.view(np.int64), whole.view(np.int64)]
                if wanted is None:
                    row = np.searchsorted(at, start, side="right") - 1
                    keys = [batch.column(k).to_numpy()[done + row] for k in ("text_a", "text_b")]
                    arrays += [*keys, start - at[row], count, folded.astype(np.int64)]
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in arrays],
                                                     ["name", "whole", "text_a", "text_b", "start", "windows", "folded"])
                else:
                    bit = arrays[0] & (FILTER_BITS - 1)
                    keep = np.flatnonzero(wanted[bit >> 3] >> (bit & 7).astype(np.uint8) & 1)
                    yield pa.RecordBatch.from_arrays(
                        [*(pa.array(x[keep], pa.int64()) for x in arrays),
                         pa.array([data[start[i]:start[i] + count[i] - 1 + length].tobytes() for i in keep], pa.binary())],
                        ["name", "whole", "bytes"])
                done += len(at) - 1

    return run


def _name_filter(names: DataFrame) -> np.ndarray:
    """One bit for each value of the names' low bits, built by Spark's bitmap functions; 16 MB whatever the input."""
    bit = names.select(F.col("name").bitwiseAND(F.lit(FILTER_BITS - 1)).alias("bit"))
    maps = bit.groupBy(F.floor(F.col("bit") / _BUCKET_BITS).alias("bucket")).agg(
        F.bitmap_construct_agg((F.col("bit") % _BUCKET_BITS)).alias("bits"))
    out = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    for row in maps.toLocalIterator():
        out[row["bucket"] * _BUCKET_BITS // 8:][:_BUCKET_BITS // 8] = np.frombuffer(bytes(row["bits"]), np.uint8)
    return out


def _count_windows(segments: DataFrame, length: int) -> DataFrame:
    """Repeated windows of names with very many segments, by counting every window's hash."""

    def windows(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                data = np.frombuffer(batch.column("bytes")[i].as_py(), np.uint8)
                first = np.arange(len(data) - length + 1)
                value = mix(_Hashes(data).of(first, first + length)).view(np.int64)
                names = [np.full(len(first), batch.column(c)[i].as_py()) for c in ("name", "whole")]
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (*names, value, first)],
                                                 ["name", "whole", "value", "first"])

    each = materialize(segments.mapInArrow(windows, "name long, whole long, value long, first long"))
    several = each.groupBy("name", "value").count().where("count > 1").drop("count")
    found = F.sort_array(F.collect_list(F.struct("first", F.col("first").alias("last"))))
    return each.join(several, ["name", "value"]).groupBy("name", "whole").agg(found.alias("found")).withColumn(
        "found", _merged(F.col("found"), "first", "last", 1))


def _merged(runs: Column, start: str, end: str, gap: int) -> Column:
    """Join sorted runs of numbers that overlap or are at most ``gap`` apart."""
    none = F.array().cast(f"array<struct<{start}:bigint,{end}:bigint>>")
    return F.aggregate(F.coalesce(runs, none), none, lambda done, s: F.when(
        (F.size(done) > 0) & (F.element_at(done, -1)[end] + gap >= s[start]), F.concat(
            F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
                F.element_at(done, -1)[start].alias(start), F.greatest(F.element_at(done, -1)[end], s[end]).alias(end)))))
        .otherwise(F.concat(done, F.array(s))))


def repeated_spans(texts: DataFrame, *, length: int = LENGTH, group: int = GROUP) -> DataFrame:
    """``text_a, text_b, spans``: the bytes of each text covered by strings of ``length`` that start twice.

    ``texts`` has ``text`` and its 128-bit key ``text_a, text_b``; one row for each text
    that has such bytes, ``spans`` as ``start, end`` sorted by start, possibly overlapping.
    """
    gram = min(GRAM, length // 2)
    segments = materialize(texts.mapInArrow(
        _scan(length, gram, None), "name long, whole long, text_a long, text_b long, start long, windows long, folded long"))
    kinds = materialize(segments.groupBy("name", "whole").agg(F.count("*").alias("count"), F.max("folded").alias("folded")))
    copied = kinds.where("count > 1").select("name", "whole", F.lit(None).cast("array<struct<first:bigint,last:bigint>>").alias("found"))
    mixed = materialize(kinds.groupBy("name").agg(
        F.count("*").alias("kinds"), F.max("folded").alias("folded")).where("kinds > 1 or folded = 1"))
    compared = (texts.select("text").mapInArrow(_scan(length, gram, _name_filter(mixed)), "name long, whole long, bytes binary")
                .groupBy("name", "whole").agg(F.any_value("bytes").alias("bytes")))
    many = mixed.where(F.col("kinds") > group).select("name")
    if many.isEmpty():
        found = _sorted(compared, length)
    else:
        compared = materialize(compared)
        found = _sorted(compared.join(many, "name", "left_anti"), length).union(
            _count_windows(compared.join(many, "name", "left_semi"), length))
    # A segment that is copied as a whole needs no list of its windows.
    found = copied.union(found.join(copied, ["name", "whole"], "left_anti"))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("first"), (F.col("windows") - 1).alias("last")))
    spans = segments.join(found, ["name", "whole"]).select(
        "text_a", "text_b", F.explode(F.transform(F.coalesce("found", whole), lambda w: F.struct(
            (F.col("start") + w["first"]).alias("start"), (F.col("start") + w["last"] + length).alias("end")))).alias("span"))
    return spans.distinct().groupBy("text_a", "text_b").agg(F.sort_array(F.collect_list("span")).alias("spans"))


def _sorted(segments: DataFrame, length: int) -> DataFrame:
    return segments.repartition("name").sortWithinPartitions("name").mapInArrow(
        _sort_names(length), "name long, whole long, found array<struct<first:bigint,last:bigint>>")


def without_repeats(documents: DataFrame, *, length: int = LENGTH, group: int = GROUP) -> DataFrame:
    """``documents`` with ``kept``, the text's bytes that stay, and ``removed``, the runs that go.

    All copies of a passage go, the first one too.  ``kept`` is binary, since a run may
    end within a character; ``removed`` is an array of ``start, end`` byte offsets.  Null
    and short texts keep all they have.  Where ``documents`` has columns of these names, the
    added ones get a number.
    """
    a, b, removed, kept = (free_name(documents.columns, n) for n in ("text_a", "text_b", "removed", "kept"))
    # Two independent 64-bit hashes tell texts apart; equal texts share their spans.
    keyed = documents.withColumns({a: F.xxhash64("text"), b: F.xxhash64(F.lit(1), "text")})
    spans = repeated_spans(keyed.select(F.col(a).alias("text_a"), F.col(b).alias("text_b"), "text"), length=length, group=group).select(
        F.col("text_a").alias(a), F.col("text_b").alias(b), F.col("spans").alias(removed))
    joined = keyed.join(spans.hint("shuffle_hash"), [a, b], "left").drop(a, b)
    return joined.withColumn(removed, _merged(F.col(removed), "start", "end", 0)).withColumn(
        kept, F.arrow_udf(_kept, "binary")("text", removed))


def _kept(texts: pa.Array, removed: pa.Array) -> pa.Array:
    out = []
    for text, runs in zip(texts, removed, strict=True):
        data, last, parts = (text.as_py() or "").encode(), 0, []
        for run in runs.as_py():
            parts.append(data[last:run["start"]])
            last = run["end"]
        out.append(b"".join([*parts, data[last:]]))
    return pa.array(out, pa.binary())


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What the removal of repeated 400-byte strings leaves of every document, with sizes and a digest.

    ``text`` is what is left; a character that a removed run cuts in two becomes U+FFFD there.
    """
    found = without_repeats(read_table(spark, root, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
        decode_utf8("kept").alias("text"))

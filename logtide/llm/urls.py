"""Allow and block URLs by lists of hosts and paths of any length.

A listed entry covers its host with all subdomains, and there every path that begins with
its own.  Each URL could therefore fit several canonical entries: the ends of its host,
each with the beginnings of its path.  Most URLs fit none, so a small filter comes first:

1. All entries go into a blocked Bloom filter: eight 64-bit words for each block, one bit
   in each word for each entry.  It is built by a distributed aggregate, and its size is
   bounded, so every task can hold it.
2. Each different URL asks the filter for the entries that it could fit.  What the filter
   rejects is certainly not listed.
3. Possible hits meet the list itself in an exact hash join, which removes false positives,
   and the longest entry decides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.llm.packed import free_name
from logtide.session import materialize

#: Bits of the filter for each listed entry; one rejected URL in about a thousand then passes by chance.
ENTRY_BITS = 16
#: The filter never grows beyond this; a longer list passes more URLs on to the exact join.
FILTER_BYTES = 64 << 20
WORDS = 8


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty for a URL without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _bits(name: str) -> list[Column]:
    """The bit that an entry sets in each of the eight words, from six bits of its hash for each."""
    return [F.expr(f"shiftleft(1L, int(shiftright({name}, {6 * i}) & 63))") for i in range(WORDS)]


def _block_key(host: Column, path: Column) -> Column:
    """The hash that chooses an entry's block."""
    return F.xxhash64(host, path)


def _bit_key(host: Column, path: Column) -> Column:
    """The hash that chooses an entry's bits, independent of its block."""
    return F.xxhash64(path, F.lit("/"), host)


def entry_filter(entries: DataFrame, *, entry_bits: int = ENTRY_BITS, most_bytes: int = FILTER_BYTES) -> np.ndarray:
    """Blocked Bloom filter of ``host, path``: one row of eight words for each block."""
    blocks = max(1, min(entries.count() * entry_bits, most_bytes * 8) // (64 * WORDS))
    entry = F.col("host"), F.col("path")
    words = (entries.select(F.pmod(_block_key(*entry), F.lit(blocks)).alias("block"), _bit_key(*entry).alias("bits"))
             .select("block", *(b.alias(f"w{i}") for i, b in enumerate(_bits("bits"))))
             .groupBy("block").agg(*(F.bit_or(f"w{i}").alias(f"w{i}") for i in range(WORDS)))).toArrow()
    table = np.zeros((blocks, WORDS), dtype=np.int64)
    table[words["block"].to_numpy()] = np.stack([words[f"w{i}"].to_numpy() for i in range(WORDS)], axis=1)
    return table


def _may_be_listed(table, where: Column, bits: Column) -> Column:
    """For each of a URL's possible entries, whether the filter knows it."""

    @F.arrow_udf("array<boolean>")
    def ask(where: pa.Array, bits: pa.Array) -> pa.Array:
        words = table.value
        block = words[where.flatten().to_numpy() % len(words)]
        shifts = (bits.flatten().to_numpy()[:, None] >> (6 * np.arange(WORDS))) & 63
        known = ((block >> shifts) & 1).all(axis=1)
        at = np.concatenate([[0], np.cumsum(where.value_lengths().to_numpy())])
        return pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(known))

    return ask(where, bits)


def _entries(rules: DataFrame) -> DataFrame:
    """The list in canonical form, one row for each host and path; an entry both allowed and blocked is blocked."""
    host = F.translate("host", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return (rules.where("host != '' and path is not null and verdict is not null")
            .groupBy(host.alias("host"), "path").agg(F.max("verdict").alias("verdict")))


def judge_urls(pages: DataFrame, rules: DataFrame, *, url: str = "url", otherwise: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``; all rows and columns stay.

    ``rules`` has ``host, path, verdict`` (``allow`` or ``block``).  A rule fits its host and all
    subdomains, where the URL's path begins with the rule's, letter for letter.  Of several the
    longest decides (host and path together, then the host).  ``rule`` is its host and path, null
    where none fits; the verdict is then ``otherwise``.  A URL that is null or has no ``://`` has an
    empty host and path and fits none.  Rules without host, path or verdict are passed over.
    Added columns whose names ``pages`` has already get a number.
    """
    added = {n: free_name(pages.columns, n) for n in ("host", "path", "rule", "verdict")}
    entries = materialize(_entries(rules))
    lengths = entries.agg(F.sort_array(F.collect_set(F.length("host"))), F.sort_array(F.collect_set(F.length("path")))).first()
    table = pages.sparkSession.sparkContext.broadcast(entry_filter(entries))

    # Ends of the host that begin at a dot or are all of it, and beginnings of the path, in the lengths that the list has.
    hosts = F.transform(F.filter(F.lit(lengths[0]).cast("array<int>"), lambda n: (n == F.length("host")) | (
        F.substring(F.col("host"), F.length("host") - n, F.lit(1)) == ".") & (n < F.length("host"))),
        lambda n: F.right(F.col("host"), n))
    paths = F.transform(F.filter(F.lit(lengths[1]).cast("array<int>"), lambda n: n <= F.length("path")),
                        lambda n: F.left(F.col("path"), n))
    pairs = F.flatten(F.transform("hosts", lambda h: F.transform("paths", lambda p: F.struct(h.alias("h"), p.alias("p")))))
    split = pages.withColumns({added["host"]: url_host(F.col(url)), added["path"]: url_path(F.col(url))})
    asked = (split.select(F.col(added["host"]).alias("host"), F.col(added["path"]).alias("path")).distinct()
             .select("*", hosts.alias("hosts"), paths.alias("paths")).select("host", "path", pairs.alias("pairs"))
             .where(F.size("pairs") > 0))
    blocks = F.transform("pairs", lambda x: _block_key(x["h"], x["p"]))
    bits = F.transform("pairs", lambda x: _bit_key(x["h"], x["p"]))
    possible = (asked.withColumn("known", _may_be_listed(table, blocks, bits))
                .select("host", "path", F.explode(F.arrays_zip("pairs", "known")).alias("x")).where("x.known")
                .select("host", "path", F.col("x.pairs.h").alias("h"), F.col("x.pairs.p").alias("p")))
    fits = possible.join(entries.select(F.col("host").alias("h"), F.col("path").alias("p"), "verdict"), ["h", "p"])
    longest = F.struct((F.length("h") + F.length("p")).alias("n"), F.length("h").alias("m"), F.concat("h", "p").alias("rule"),
                       "verdict")
    best = fits.groupBy(F.col("host").alias("_host"), F.col("path").alias("_path")).agg(F.max(longest).alias("_best"))
    found = best.select(F.struct("*").alias(free_name(split.columns, "_found")))
    f = found[found.columns[0]]
    return split.join(found, (split[added["host"]] == f["_host"]) & (split[added["path"]] == f["_path"]), "left").select(
        *(split[f"`{c}`"] for c in split.columns), f["_best"]["rule"].alias(added["rule"]),
        F.coalesce(f["_best"]["verdict"], F.lit(otherwise)).alias(added["verdict"]))

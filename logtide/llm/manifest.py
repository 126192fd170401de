"""Merkle manifest of a dataset: prove what each row was, and find rows changed since.

Every row is a leaf.  The leaves of a group stand in the order of their keys and form a
binary tree of SHA-256 digests, and the roots of all groups form the tree of the dataset.
Trees of any size are built in aligned blocks of ``BLOCK`` consecutive nodes: a block
becomes a subtree in one task, and the tops of the blocks are the leaves of the next,
much smaller, distributed level.

The tree is persistent.  A changed leaf makes a new version of it that copies only the
leaf's ancestors, first within its block, then along the path above the block, and shares
all other nodes with the first version.  Versions are never merged: each shows what the
root would be if only this leaf had changed.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.operators.ordered import ordered_prefix
from logtide.session import materialize

#: Nodes that one task turns into a subtree at once; a power of two.
BLOCK = 1024

_PATH = "array<struct<before: string, after: string>>"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 over the values in order, each with its length in bytes in front; null is a lone ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def fold(node: Column, path: Column) -> Column:
    """The digest that ``node`` leads to along a path of siblings."""
    return F.aggregate(path, node, lambda below, s: F.sha2(F.concat(s["before"], below, s["after"]), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 over the siblings of a path, from the leaf upwards."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _grow(levels_of_full_block: int):
    """Turn one block of nodes into a subtree: each node's path in it, its top, and the tops of changed versions."""

    def grow(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        nodes, count = block["node"].to_pylist(), block.num_rows
        whole = block["block"][0].as_py() > 0 or count == 1 << levels_of_full_block
        levels = levels_of_full_block if whole else (count - 1).bit_length()
        at, layers = np.arange(count), []
        tops = [None if now == node else now for now, node in zip(block["current"].to_pylist(), nodes, strict=True)]
        changed = [i for i, top in enumerate(tops) if top is not None]
        for level in range(levels):
            padded = np.array([*nodes, "", ""], dtype=object)
            place = at >> level
            layers.append((np.where(place & 1, padded[place - 1], ""), np.where(place & 1, "", padded[place + 1])))
            before, after = layers[-1]
            for i in changed:
                tops[i] = _digest(before[i] + tops[i] + after[i])
            nodes = [_digest("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
        sides = [np.array([layer[side] for layer in layers], dtype=object).T.reshape(-1) for side in (0, 1)]
        path = pa.ListArray.from_arrays(pa.array(np.arange(count + 1) * levels, pa.int32()), pa.StructArray.from_arrays(
            [pa.array(side, pa.string()) for side in sides], ["before", "after"]))
        return (block.append_column("path", path).append_column("top", pa.array([nodes[0]] * count, pa.string()))
                .append_column("version", pa.array(tops, pa.string())))

    return grow


def _climb(nodes: DataFrame, block: int) -> DataFrame:
    """Add ``path`` (to the root of its tree), ``root`` and ``version`` to nodes ``tree, place, node, current``.

    ``place`` counts from 0 within each tree.  ``version`` is the root that the tree has with
    ``current`` in place of ``node``; it is null where both are equal.
    """
    placed = nodes.withColumn("block", F.floor(F.col("place") / block).cast("long"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in placed.schema.fields)
    grown = materialize(placed.groupBy("tree", "block").applyInArrow(
        _grow(block.bit_length() - 1), f"{schema}, path {_PATH}, top string, version string"))
    tops = grown.where(F.col("place") % block == 0).select("tree", F.col("block").alias("place"), F.col("top").alias("node"),
                                                           F.col("top").alias("current"))
    if tops.where("place > 0").isEmpty():
        return grown.withColumnRenamed("top", "root").drop("block")
    upper = _climb(tops, block).select("tree", F.col("place").alias("block"), F.col("path").alias("above"), "root")
    return grown.join(upper, ["tree", "block"]).select(
        *nodes.columns, F.concat("path", "above").alias("path"), "root", fold(F.col("version"), F.col("above")).alias("version"))


def _places(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Number the rows of each ``tree`` from 0; rows equal in everything take neighbouring places."""
    counted = leaves.groupBy(*leaves.columns).agg(F.count("*").alias("copies"))
    first = ordered_prefix(counted, order, "copies", "first", group_by=["tree"], how="sum")
    # Many equal rows unfold in two steps, so that no list of places grows with their number.
    step = 1 << 16
    runs = first.withColumn("run", F.explode(F.sequence(F.lit(0), F.floor((F.col("copies") - 1) / step))))
    within = F.sequence(F.lit(0), F.least(F.lit(step), F.col("copies") - F.col("run") * step) - 1)
    return runs.withColumn("copy", F.explode(within)).select(
        *leaves.columns, (F.col("first") + F.col("run") * step + F.col("copy")).cast("long").alias("place"))


def manifest(rows: DataFrame, *, group: Column, key: Column, leaf: Column, current: Column | None = None,
             block: int = BLOCK) -> DataFrame:
    """One row per row of ``rows``: where it stands in the dataset's tree, and the root as it is now.

    ``group`` (text), ``key``, ``leaf`` and ``current`` are expressions over ``rows``; the last two
    are digests of the row as it was and as it is now (not given: unchanged).  Returns ``group, key,
    leaf, current, subroot, root, path, folded_root, verified``: the siblings from the leaf to the
    root, the root recomputed from ``current`` with the original siblings, and whether it
    is still the same.

    Groups stand in the order of their names, bytewise, null first; leaves by key, null first,
    then by digest.  A row without a partner is hashed alone, a lone leaf is its group's root.
    Equal rows are leaves of their own.  No rows give no rows.
    """
    if block < 2 or block & (block - 1):
        raise ValueError("a block holds a power of two nodes")
    # The letter in front keeps the order of the names and gives null a place before them.
    leaves = rows.select(F.coalesce(F.concat(F.lit("b"), group.cast("string")), F.lit("a")).alias("tree"), key.alias("key"),
                         leaf.alias("node"), (leaf if current is None else current).alias("current"))
    groups = _climb(_places(leaves, ["key", "node", "current"]), block)
    roots = materialize(groups.where("place = 0").select("tree", F.col("root").alias("node"), F.lit(1).alias("one")))
    ranked = ordered_prefix(roots, ["tree"], "one", "place", how="sum", blocks=1 + roots.count() // (64 * block))
    whole = _climb(ranked.select(F.lit("").alias("tree"), "place", "node", F.col("node").alias("current"),
                                 F.col("tree").alias("name")), block)
    above = whole.select(F.col("name").alias("tree"), F.col("path").alias("above"), F.col("root").alias("top"))
    version = F.coalesce(fold(F.col("version"), F.col("above")), F.col("top"))
    return groups.join(above, "tree").select(
        F.when(F.col("tree") != "a", F.substring("tree", 2, 1 << 30)).alias("group"), "key", F.col("node").alias("leaf"),
        "current", F.col("root").alias("subroot"), F.col("top").alias("root"), F.concat("path", "above").alias("path"),
        version.alias("folded_root"), (version == F.col("top")).alias("verified"))

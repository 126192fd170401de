"""Near-duplicate embeddings: exact threshold pairs by dual traversal of cover trees.

Equal vectors are merged first, with their number.  The rest is dealt into blocks: where
the vectors form clusters, each goes to its nearest node in the top of a cover tree over a
sample, so that blocks are compact; else at random.  Each block becomes a cover tree, built
once: nested levels of nodes, each level with half the radius of the one above, where every
vector lies within a node's covering radius.  Two blocks are compared only if their own
covering radii allow a link between them, and two trees from the top.  A pair of nodes is
dropped once their distance, less both covering radii, exceeds the threshold; pairs that
remain at the lowest level are compared vector by vector in double precision.  Each pair of
blocks is one group of a shuffle, so no task holds more than two blocks, and pairs are
counted where they are found, not passed on.
"""

from __future__ import annotations

from dataclasses import dataclass
from io import BytesIO

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm.graph import components
from logtide.session import materialize
from logtide.sources.tables import read_table

LEAST_COSINE = 0.95
#: Vectors of a block: two blocks and their distances take about 100 MB in a task.
BLOCK = 4096
#: Nodes that vectors are dealt to, and vectors in the sample that they are chosen from.
MOST_NODES = 4096
SAMPLE = 4096
#: Blocks whose centres one task compares with as many others.
CENTRES = 1024
#: Radii of the levels, on the unit sphere.
RADII = (1.0, 0.5, 0.25, 0.125)
_SLACK = 1e-6
#: Allowance for rounding where nodes are compared in single precision.
_SINGLE_SLACK = 1e-5


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0.0, 2.0 - 2.0 * (a @ b.T)))


def _unit(points: np.ndarray) -> np.ndarray:
    points = points.astype(np.float64)
    points = points / np.abs(points).max(axis=1, keepdims=True)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


@dataclass
class _CoverTree:
    """Nested levels over unit vectors.

    ``centres[k]`` are the row numbers of level k's nodes, those of the level above first;
    ``parent[k]`` are their parents' places in that level, and ``reach[k]`` the distances from
    the nodes to their farthest vectors.  The last level holds the vectors themselves.
    """

    points: np.ndarray
    centres: list[np.ndarray]
    parent: list[np.ndarray]
    reach: list[np.ndarray]

    @classmethod
    def build(cls, points: np.ndarray) -> _CoverTree:
        tree = cls(points, [], [], [])
        for radius in RADII:
            tree._add_level(radius)
        tree._append(np.setdiff1d(np.arange(len(points)), tree.centres[-1]))
        owner = np.empty(len(points), np.int64)
        owner[tree.centres[-1]] = np.arange(len(points))
        tree.reach = [np.zeros(len(points))]
        for level in range(len(RADII), 0, -1):
            owner = tree.parent[level][owner]
            apart = np.linalg.norm(points - points[tree.centres[level - 1][owner]], axis=1)
            reach = np.zeros(len(tree.centres[level - 1]))
            np.maximum.at(reach, owner, apart)
            tree.reach.insert(0, reach)
        return tree

    def _add_level(self, radius: float) -> None:
        """Nodes that cover all vectors within ``radius``."""
        chosen = self.centres[-1] if self.centres else np.zeros(0, np.int64)
        rest, new = np.setdiff1d(np.arange(len(self.points)), chosen), []
        for first in range(0, len(rest), 256):
            some = rest[first:first + 256]
            old = np.concatenate([chosen, np.array(new, np.int64)])
            covered = (_distance(self.points[some], self.points[old]).min(axis=1) <= radius if len(old)
                       else np.zeros(len(some), dtype=bool))
            among = _distance(self.points[some], self.points[some]) <= radius
            for k, i in enumerate(some):
                if not covered[k]:
                    new.append(int(i))
                    covered |= among[k]
        self._append(np.array(new, np.int64))

    def _append(self, new: np.ndarray) -> None:
        """Add a level: the nodes of the one above and ``new`` ones, each below its nearest node there."""
        above = self.centres[-1] if self.centres else np.zeros(0, np.int64)
        near = [_distance(self.points[new[i:i + 256]], self.points[above]).argmin(axis=1) if len(above)
                else np.zeros(len(new[i:i + 256]), np.int64) for i in range(0, len(new), 256)]
        self.centres.append(np.concatenate([above, new]))
        self.parent.append(np.concatenate([np.arange(len(above)), *near]))

    def children(self, level: int) -> tuple[np.ndarray, np.ndarray]:
        """Places of the next level sorted by parent, and where each parent's children begin."""
        order = np.argsort(self.parent[level + 1], kind="stable")
        return order, np.searchsorted(self.parent[level + 1][order], np.arange(len(self.centres[level]) + 1))


def _dealing_nodes(classes: DataFrame, most: int) -> np.ndarray:
    """Unit vectors of the finest cover-tree level over a sample that has at most ``most`` nodes; none if all have more."""
    sample = classes.orderBy(F.xxhash64("key")).limit(SAMPLE).select("embedding").toPandas()["embedding"]
    length = sample.map(len).mode()[0]
    tree = _CoverTree.build(_unit(np.stack(sample[sample.map(len) == length])))
    fitting = [centres for centres in tree.centres[:-1] if len(centres) <= most]
    return tree.points[fitting[-1]] if fitting else np.zeros((0, length))


def _nearest(nodes: np.ndarray):
    """The number of the node nearest to a vector; 0 for vectors of another length."""

    @F.pandas_udf("long")
    def nearest(vectors: pd.Series) -> pd.Series:
        out, same = np.zeros(len(vectors), np.int64), np.flatnonzero(vectors.map(len) == nodes.shape[1])
        for some in np.array_split(same, -(-len(same) // 1024) or 1):
            if len(some):
                out[some] = (_unit(np.stack(vectors.iloc[some])) @ nodes.T).argmax(axis=1)
        return pd.Series(out)

    return nearest


def _deal(classes: DataFrame, block: int) -> DataFrame:
    """Add ``length`` and ``block``: vectors of one length, near the same node, about ``block`` of them at most."""
    blocks = -(-classes.count() // block)
    nodes = _dealing_nodes(classes, min(MOST_NODES, 2 * blocks)) if blocks > 1 else np.zeros((0, 0))
    dealt = classes.withColumn("length", F.size("embedding").cast("long")).withColumn(
        "node", _nearest(nodes)("embedding") if len(nodes) > 1 else F.lit(0).cast("long"))
    if len(nodes) > 1:
        dealt = materialize(dealt)
    parts = dealt.groupBy("length", "node").agg(F.ceil(F.count("*") / block).alias("parts"))
    # 31 bits for the length, 12 for the node and 20 for the part of its vectors.
    number = F.shiftleft("length", 32) + F.shiftleft("node", 20) + F.pmod(F.xxhash64("key"), F.col("parts"))
    return dealt.join(parts, ["length", "node"]).withColumn("block", number)


def _pack(group: pd.DataFrame) -> pd.DataFrame:
    """A block as one row, with its cover tree, and the ball that holds its vectors."""
    points = np.stack(group["embedding"])
    tree, file = _CoverTree.build(_unit(points)), BytesIO()
    levels = {f"{name}{k}": level for name in ("centres", "parent", "reach") for k, level in enumerate(getattr(tree, name))}
    np.savez(file, points=points, ids=group["id"].to_numpy(np.int64), copies=group["copies"].to_numpy(np.int64), **levels)
    centre = tree.points.mean(axis=0)
    return pd.DataFrame({"block": [group["block"].iloc[0]], "length": [group["length"].iloc[0]], "centre": [centre],
                         "radius": [np.linalg.norm(tree.points - centre, axis=1).max()], "tree": [file.getvalue()]})


def _block_pairs(packed: DataFrame, cosine: float) -> DataFrame:
    """``a, b`` with a <= b: the pairs of blocks, each with itself too, whose balls are near enough for a link."""
    most = float(np.sqrt(2 - 2 * cosine)) + _SLACK

    def near(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        one, two = (group[group["chunk"] == k] for k in key[1:])
        found = []
        if len(one) and len(two):
            x, y, reach = np.stack(one["centre"]), np.stack(two["centre"]), two["radius"].to_numpy()
            for block, centre, radius in zip(one["block"], x, one["radius"], strict=True):
                close = two["block"].to_numpy()[np.linalg.norm(y - centre, axis=1) <= most + radius + reach]
                found.append(np.stack([np.minimum(block, close), np.maximum(block, close)], axis=1))
        pairs = np.unique(np.concatenate(found), axis=0) if found else np.zeros((0, 2), np.int64)
        return pd.DataFrame(pairs, columns=["a", "b"])

    chunks = -(-packed.count() // CENTRES) or 1
    balls = packed.select("block", "length", "centre", "radius", F.pmod(F.xxhash64("block"), F.lit(chunks)).alias("chunk"))
    balls = balls.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))
    return balls.groupBy("length", F.least("chunk", "other").alias("x"), F.greatest("chunk", "other").alias("y")).applyInPandas(
        near, "a long, b long")


def _unpack(packed: bytes) -> tuple[_CoverTree, np.ndarray, np.ndarray]:
    """The tree of a block, its vectors' ids and their numbers of copies."""
    with np.load(BytesIO(packed)) as file:
        levels = ([file[f"{name}{k}"] for k in range(len(RADII) + 1)] for name in ("centres", "parent", "reach"))
        return _CoverTree(_unit(file["points"]), *levels), file["ids"], file["copies"]


def _product(order_a, at_a, order_b, at_b, a, b):
    """All pairs of a child of ``a[k]`` and a child of ``b[k]``, for every k."""
    na, nb = at_a[a + 1] - at_a[a], at_b[b + 1] - at_b[b]
    k = np.repeat(np.arange(len(a)), na * nb)
    i = np.arange(len(k)) - np.repeat(np.cumsum(na * nb) - na * nb, na * nb)
    return order_a[at_a[a][k] + i // nb[k]], order_b[at_b[b][k] + i % nb[k]]


def _close_pairs(one: _CoverTree, two: _CoverTree, cosine: float):
    """Pieces of (rows of ``one``, rows of ``two``): all pairs of vectors with at least this cosine."""
    most = np.sqrt(2 - 2 * cosine) + _SLACK
    stack = []
    # Nodes x and y may hold a pair if |x - y| <= most + reach x + reach y.  Squared, with |x - y|^2 = 2 - 2xy, this is
    # one product of x and y with three more places each.  The top levels meet in strips to bound the memory.
    x, y = one.points[one.centres[0]], two.points[two.centres[0]]
    far, reach = most + one.reach[0], two.reach[0]
    x = np.column_stack([x, far ** 2 / 2, far, np.ones(len(x))]).astype(np.float32)
    y = np.column_stack([y, np.ones(len(y)), reach, reach ** 2 / 2]).astype(np.float32).T
    for first in range(0, len(x), 512):
        a, b = np.divmod(np.flatnonzero(x[first:first + 512] @ y >= 1 - _SINGLE_SLACK), y.shape[1])
        stack.append((0, a + first, b))
    below = [(one.children(k), two.children(k)) for k in range(len(RADII))]
    while stack:
        level, a, b = stack.pop()
        if len(a) > 1 << 14:
            stack += [(level, a[:len(a) // 2], b[:len(b) // 2]), (level, a[len(a) // 2:], b[len(b) // 2:])]
            continue
        x, y = one.centres[level][a], two.centres[level][b]
        if level == len(RADII):
            near = np.einsum("ij,ij->i", one.points[x], two.points[y]) >= cosine
            yield x[near], y[near]
            continue
        apart = np.sqrt(np.maximum(0.0, 2 - 2 * np.einsum("ij,ij->i", one.points[x], two.points[y])))
        keep = apart <= most + one.reach[level][a] + two.reach[level][b]
        (order_a, at_a), (order_b, at_b) = below[level]
        for some in np.array_split(np.flatnonzero(keep), max(1, int(keep.sum()) // 256)):
            if len(some):
                stack.append((level + 1, *_product(order_a, at_a, order_b, at_b, a[some], b[some])))


def _join(root: np.ndarray, x: np.ndarray, y: np.ndarray) -> None:
    """Merge the groups of linked vectors; ``root`` names a member of each one's group."""
    while True:
        a, b = root[x], root[y]
        apart = a != b
        if not apart.any():
            return
        np.minimum.at(root, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (root[root] != root).any():
            root[:] = root[root]


def _compare(cosine: float):
    """Compare the two blocks of a group (or one with itself): the links of each vector here, and its group's root."""

    def run(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        trees, ids, copies = map(list, zip(*map(_unpack, group.sort_values("block")["tree"]), strict=True))
        links, shift = [np.zeros(len(i), np.int64) for i in ids], len(ids[0]) if len(trees) == 2 else 0
        ids, root = np.concatenate(ids), np.arange(sum(map(len, ids)))
        for x, y in _close_pairs(trees[0], trees[-1], cosine):
            np.add.at(links[0], x, copies[-1][y])
            if len(trees) == 2:
                np.add.at(links[1], y, copies[0][x])
            _join(root, x, y + shift)
        return pd.DataFrame({"id": ids, "links": np.concatenate(links), "to": ids[root]})

    return run


def near_duplicates(vectors: DataFrame, *, least_cosine: float = LEAST_COSINE, block: int = BLOCK) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (``vec_id, embedding``).

    Links join vectors with a cosine of at least ``least_cosine``; ``n_links`` counts the
    other rows linked directly, ``component_id`` is the smallest id reachable, and
    ``kept`` marks the row whose id that is.  Vectors that are null, all zero, or hold
    null or non-finite numbers link with nothing, and so do vectors of another length.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", F.when(usable, F.col("embedding")).alias("embedding"))
    rows = rows.withColumn("key", F.struct(F.xxhash64("embedding"), F.hash("embedding")))
    classes = materialize(rows.where("embedding is not null").groupBy("key").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first"), F.any_value("embedding").alias("embedding"))
        .withColumn("id", F.monotonically_increasing_id()))
    packed = materialize(_deal(classes, block).select("block", "length", "id", "copies", "embedding").groupBy("block").applyInPandas(
        _pack, "block long, length long, centre array<double>, radius double, tree binary"))
    pairs = materialize(_block_pairs(packed, least_cosine))
    members = pairs.select("a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("block"))
    compared = members.join(packed.select("block", "tree"), "block").groupBy("a", "b").applyInPandas(
        _compare(least_cosine), "id long, links long, to long")
    found = materialize(compared.groupBy("id").agg(
        F.sum("links").alias("links"), F.collect_set(F.when(F.col("to") != F.col("id"), F.col("to"))).alias("to")))
    groups = components(found.select(F.col("id").alias("a"), F.explode("to").alias("b")))
    joined = (classes.select("id", "key", "first").join(found.select("id", "links"), "id")
              .join(groups.withColumnRenamed("node", "id"), "id", "left")
              .withColumn("component", F.coalesce("component", "id")))
    least = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    of_key = joined.join(least, "component").select("key", "links", "component_id")
    return rows.select("vec_id", F.when(F.col("embedding").isNotNull(), F.col("key")).alias("key")).join(
        of_key, "key", "left").select(
        "vec_id", F.coalesce(F.col("links") - 1, F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component_id", "vec_id"), F.lit(False)).alias("kept"))


def embedding_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Links and components of all rows of the embeddings table at a cosine of 0.95 or more."""
    return near_duplicates(read_table(spark, root, "embeddings").select("vec_id", "embedding"))

"""Near duplicates and repeated passages against brute force, with odd rows and forced splitting of hot groups."""

import collections
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from logtide.llm import embeddings, graph, simhash, substrings


def _groups(n, linked):
    """Smallest reachable member of each of ``n`` nodes."""
    label = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_of_paths_stars_and_cycles(spark):
    links = [(i, i + 1) for i in range(20)] + [(30, j) for j in range(31, 60)] + [(70, 71), (71, 72), (72, 70), (80, 80)]
    got = {r.node: r.component for r in graph.components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = _groups(81, links)
    assert got == {n: expected[n] for n in {x for link in links for x in link} - {80}}


@pytest.mark.parametrize("cell", [4096, 8])
def test_fingerprint_links_match_brute_force(spark, cell):
    rng = random.Random(4)
    centres = [rng.getrandbits(64) for _ in range(6)]
    values = {0, 2**64 - 1} | {c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(6))) for c in centres for _ in range(60)}
    values = sorted(values)
    pairs = [(i, j) for i, a in enumerate(values) for j in range(i) if (a ^ values[j]).bit_count() <= 3]
    signed = np.array(values, dtype=np.uint64).view(np.int64).tolist()
    found = simhash.linked_fingerprints(spark.createDataFrame([(v,) for v in signed], "print long"), cell=cell).collect()
    place = {v: i for i, v in enumerate(signed)}
    assert _groups(len(values), [(place[r.a], place[r.b]) for r in found]) == _groups(len(values), pairs)


def test_near_duplicates_keep_one_of_each_group(spark):
    base = " ".join(f"word{i}" for i in range(300))
    # Made-up texts: copies, a near copy, texts without words, and a repeated id.
    rows = [(5, base), (3, base.upper()), (9, base + " more"), (1, None), (2, " \n"), (4, "else"), (4, "other thing here")]
    docs = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "doc_id long, text string, _row int")
    found = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert {(5, 3), (3, 3), (1, 1), (2, 1), (4, 4)} <= found
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) in ([1, 4, 4, 5], [1, 4, 4, 5, 9])
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


def test_embedding_links_match_brute_force(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(12, 16))
    vectors = [(centres[i % 12] + rng.normal(size=16) * 0.12 * (i % 5)).astype(np.float32).tolist() for i in range(300)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0], [2.0, 4.0]]
    rows = list(enumerate([*vectors, *odd]))
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    pairs = [(i, j) for i in range(300) for j in range(i) if close[i, j]] + [(305, 306)]
    group, links = _groups(len(rows), pairs), collections.Counter(x for pair in pairs for x in pair)
    got = embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), block=64).collect()
    assert sorted(tuple(r) for r in got) == [(i, links[i], group[i], group[i] == i) for i, _ in rows]


def test_clustered_embeddings_match_brute_force_with_few_block_pairs(spark, monkeypatch):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 32))
    vectors = centres[rng.integers(40, size=8000)] + rng.normal(size=(8000, 32)) * 0.28
    planted = vectors[rng.integers(8000, size=2000)] + rng.normal(size=(2000, 32)) * 0.05
    vectors = np.concatenate([vectors, planted]).astype(np.float32)
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    root, links = np.arange(len(unit)), np.zeros(len(unit), int)

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for first in range(0, len(unit), 1000):
        close = np.argwhere(unit[first:first + 1000] @ unit.T >= 0.95) + [first, 0]
        for a, b in close[close[:, 0] != close[:, 1]]:
            links[a] += 1
            low, high = sorted((top(a), top(b)))
            root[high] = low
    assert links.sum() > 4000
    seen = []
    pairs = embeddings._block_pairs
    monkeypatch.setattr(embeddings, "CENTRES", 20)
    monkeypatch.setattr(embeddings, "_block_pairs", lambda packed, cosine: seen.append((packed, pairs(packed, cosine))) or seen[0][1])
    frame = spark.createDataFrame(pd.DataFrame({"vec_id": np.arange(len(unit)), "embedding": list(vectors)}))
    got = embeddings.near_duplicates(frame, block=200).orderBy("vec_id").toPandas()
    assert (got["n_links"] == links).all() and (got["component_id"] == [top(i) for i in range(len(unit))]).all()
    blocks, compared = seen[0][0].count(), seen[0][1].count()
    assert blocks >= 50 and compared < 5 * blocks


def _removed(texts, length):
    """Bytes that stay, by looking at every window of every text."""
    seen = collections.Counter(t[p:p + length] for t in texts for p in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for p in range(len(t) - length + 1):
            if seen[t[p:p + length]] > 1:
                gone[p:p + length] = b"\1" * length
        out.append(bytes(b for b, g in zip(t, gone, strict=True) if not g))
    return out


@pytest.mark.parametrize("group", [4096, 3])
def test_repeated_passages_match_brute_force(spark, group):
    rng = random.Random(2)
    passages = ["".join(rng.choice("abcd ") for _ in range(300)) for _ in range(4)]

    def part():
        kind = rng.randrange(3)
        if kind == 0:
            return rng.choice(passages)[rng.randrange(100):][:rng.randrange(200)]
        return "xy" * rng.randrange(60) if kind == 1 else "".join(rng.choice("abé") for _ in range(rng.randrange(60)))

    texts = ["".join(part() for _ in range(6)) for _ in range(150)] + [None, "", "é" * 45, "short"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: bytes(r.kept) for r in substrings.without_repeats(docs, length=40, group=group).collect()}
    assert [got[i] for i in range(len(texts))] == _removed([(t or "").encode() for t in texts], 40)


def test_repeated_passages_of_an_empty_table(spark):
    assert substrings.without_repeats(spark.createDataFrame([], "doc_id long, text string")).where(F.size("removed") > 0).count() == 0


def test_repeats_of_400_bytes_equal_brute_force(spark, tmp_path):
    import hashlib
    import random

    random.seed(8)
    passages = ["".join(random.choices("abcé ", k=n)) for n in (420, 399, 900)]  # made up
    texts = [None, "", passages[0], f"x{passages[0]}y{passages[1]}", f"{passages[2]}--{passages[2]}", passages[1][:300], "z" * 450, f"q{passages[2][100:]}"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    data = [(t or "").encode() for t in texts]
    places = {}
    for i, d in enumerate(data):
        for at in range(len(d) - 399):
            places.setdefault(d[at:at + 400], []).append((i, at))
    gone = {(i, b) for found in places.values() if len(found) > 1 for i, at in found for b in range(at, at + 400)}
    for row in substrings.document_repeats(spark, str(tmp_path)).collect():
        d, i = data[row.doc_id], row.doc_id
        kept = bytes(d[b] for b in range(len(d)) if (i, b) not in gone)
        runs = sum((i, b) in gone and (i, b - 1) not in gone for b in range(len(d)))
        assert tuple(row)[1:5] == (len(d), len(d) - len(kept), runs, hashlib.sha256(kept).hexdigest())
        assert row.text == kept.decode(errors="replace")
    clashing = docs.selectExpr("text", "doc_id as kept", "1 as removed", "2 as text_a", "3 as spans")
    assert substrings.without_repeats(clashing).columns == [*clashing.columns, "removed_1", "kept_1"]
    assert substrings.without_repeats(clashing).where("size(removed_1) > 0").count() == len({i for i, _ in gone})

"""Classifiers and the language model: held-out accuracy, and counts against a plain restatement."""

import collections
import functools
import math
import random

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F

from logtide.llm import language_model, quality, toxicity

# All texts here are made up for the tests.
WORDS = [a + b for a in ("ba", "ke", "lo", "mi", "nu", "ra") for b in ("ta", "so", "vi", "de", "pu")]


def _texts(n, seed, mark):
    rng, rows = random.Random(seed), []
    for i in range(n):
        words, label = [rng.choice(WORDS) for _ in range(rng.randrange(5, 60))], i % 2
        if label == 0:
            words = [w if rng.random() < 0.7 else mark(rng) for w in words] + [mark(rng)]
        rows.append((i, " ".join(words), label))
    return rows


def _accuracy(frame, label):
    return ((frame["score"] >= 0.5).astype(int) == frame[label]).mean()


def test_quality_learns_from_some_and_scores_others(spark):
    rows = _texts(400, 1, lambda rng: rng.choice(["$$$", "###", "%%%"]))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    labels = docs.select("doc_id", "quality").where("doc_id < 300")
    weights = quality.train(docs, labels)
    scored = docs.where("doc_id >= 300").withColumn("score", quality.score(F.col("text"), weights)).toPandas()
    assert _accuracy(scored, "quality") > 0.95
    odd = spark.createDataFrame([(None,), ("",), ("x" * 300_000,), (" \n",)], "text string")
    values = [r[0] for r in odd.select(quality.score(F.col("text"), weights)).collect()]
    assert all(0 <= v <= 1 for v in values) and values[0] == values[1] == values[3]


def test_quality_without_labels_is_undecided(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    weights = quality.train(docs, spark.createDataFrame([(7, 1), (1, None)], "doc_id long, quality int"))
    assert {r[0] for r in docs.select(quality.score(F.col("text"), weights)).collect()} == {0.5}


def test_toxicity_learns_its_lexicon(spark):
    rows = [(i, t, 1 - label) for i, t, label in _texts(900, 2, lambda rng: rng.choice(["zorg", "Blarp", "ïxxen"]))]
    docs = spark.createDataFrame([*rows, (None, None, None), (5000, "", None)], "doc_id long, text string, toxic int")
    labels = docs.select("doc_id", "toxic").where("doc_id < 700")
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), labels, trees=5).toPandas()
    assert len(scored) == len(rows) + 2 and scored["score"].between(0, 1).all()
    held = scored.merge(pd.DataFrame(rows, columns=["doc_id", "text", "toxic"]).query("doc_id >= 700"), on="doc_id")
    assert _accuracy(held, "toxic") > 0.95
    alone = toxicity.score_toxicity(docs.select("doc_id", "text"), labels.where("toxic = 1")).toPandas()
    assert (alone["score"] == 1).all()


def _baseline(rows, train):
    fold = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
    words = [(text or "").encode().translate(fold).split() for _, text in rows]
    counts = collections.Counter(w for ws, t in zip(words, train, strict=True) if t for w in [*ws, None])
    total = sum(counts.values())
    return [(len(ws) + 1, sum(counts[w] > 0 for w in [*ws, None]),
             sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in [*ws, None])) for ws in words]


def test_language_model_baseline_and_passes(spark):
    rows = [(i, t) for i, t, _ in _texts(120, 3, lambda rng: "É" + str(rng.randrange(50)))] + [(7, None), (7, ""), (None, "Ba TA")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    train = F.coalesce(F.col("doc_id") % 5 != 0, F.lit(False))
    expected = sorted((str(i), *x) for (i, _), x in zip(rows, _baseline(rows, [i is not None and i % 5 != 0 for i, _ in rows]), strict=True))
    results = []
    for options in ({}, {"table_strings": 300, "table_words": 10}):
        got = sorted((str(r.doc_id), r.n_tokens, r.n_known, r.base_score, r.score)
                     for r in language_model.score_texts(docs, train, **options).collect())
        assert [g[:3] for g in got] == [e[:3] for e in expected]
        assert np.allclose([g[3] for g in got], [e[3] for e in expected])
        results.append([g[4] for g in got])
    assert np.allclose(*results) and max(results[0]) < 0


def test_context_tree_gives_a_distribution(spark):
    """After one context, the chances of all 256 next bytes add up to 1, and the seen ones lead."""
    context = int.from_bytes(b"abcd", "big") << 8
    rows = [(context + i, {ord("e"): 90, ord("f"): 10}.get(i, 0)) for i in range(256)]
    found = language_model.tree_predictions(spark.createDataFrame(rows, "key long, n long")).orderBy("key").toPandas()
    chance = 10 ** found["value"].to_numpy()
    assert math.isclose(chance.sum(), 1) and chance.argmax() == ord("e") and 0.8 < chance.max() < 0.9


def _tree_score(train, text, depth=5):
    """Decimal logarithm of the text's chance, from the recursive definition of context-tree weighting."""
    counts = collections.defaultdict(lambda: [0, 0])
    children = collections.defaultdict(set)

    def decisions(data):
        data = bytes(depth) + data + b"\0"
        for at in range(depth, len(data)):
            for bit in range(8):
                yield (bit, data[at] >> (8 - bit)), data[at - depth:at], data[at] >> (7 - bit) & 1

    for number, known in enumerate((*train, text)):
        for place, context, value in decisions(known):
            for d in range(depth + 1):
                counts[place, context[depth - d:]][value] += number < len(train)
                if d:
                    children[place, context[depth - d + 1:]].add(context[depth - d:])

    @functools.cache
    def alone(place, context):
        a, b = counts[place, context]
        return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)

    @functools.cache
    def under(place, context):
        return sum(weighted(place, c) for c in children[place, context])

    @functools.cache
    def weighted(place, context):
        own = alone(place, context)
        return own if len(context) == depth else float(np.logaddexp(own, under(place, context))) - math.log(2)

    total = 0
    for place, context, value in decisions(text):
        chance = None
        for d in range(depth, -1, -1):
            node = place, context[depth - d:]
            estimate = (counts[node][value] + 0.5) / (sum(counts[node]) + 1)
            share = 1 if chance is None else 1 / (1 + math.exp(min(700, under(*node) - alone(*node))))
            chance = share * estimate + (1 - share) * (chance or 0)
        total += math.log10(chance)
    return total


def test_language_model_equals_the_definition(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BROADCAST_SUMMARIES", 0)
    train = [t.encode() for _, t, _ in _texts(12, 4, lambda rng: "é" + str(rng.randrange(9)))] + [b"", b"aaaaaaaaaaaa"]
    for text in ("bata keso zz", "", "aaaaaa"):
        docs = spark.createDataFrame([(1, t.decode()) for t in train] + [(0, text)], "doc_id long, text string")
        for most in (0, 50, 10**6):
            got = language_model.score_texts(docs, F.col("doc_id") == 1, table_strings=most).where("doc_id = 0").first()
            assert math.isclose(got.score, _tree_score(train, text.encode()), rel_tol=1e-9)


def test_whole_subtrees_are_never_divided(monkeypatch):
    monkeypatch.setattr(language_model, "STAGE_ROWS", 10)
    subtree = np.repeat(np.arange(9), [1, 40, 3, 3, 9, 1, 25, 2, 6])
    batches = pa.table({"subtree": subtree}).to_batches(max_chunksize=4)
    tables = [t["subtree"].to_numpy() for t in language_model._whole_subtrees(iter(batches))]
    assert len(tables) > 3 and (np.concatenate(tables) == subtree).all()
    assert all(a[-1] < b[0] for a, b in zip(tables, tables[1:]))

"""Results for whole tables with odd rows, against plain restatements."""

import hashlib
import re

import xxhash
from pyspark.sql import functions as F

from logtide.llm import secrets, simhash

ASCII_LOWER = {i: i + 32 for i in range(65, 91)}


def _documents(spark, root):
    return [(r.doc_id, r.text or "") for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()]


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text.translate(ASCII_LOWER))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_of_all_documents(spark, odd):
    got = simhash.document_fingerprints(spark, odd).select("doc_id", "fingerprint").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(str((i, f"{_fingerprint(t):016x}")) for i, t in _documents(spark, odd))


def _formats(text):
    """Spans of the three key formats, left to right for each."""
    name = "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in word)
                    for word in ("password", "passwd", "secret", "token", "api_?key"))
    found = [(m.start(), 0, f"assign:{m.start()}:{m.end()}")
             for m in re.finditer(rf"""(?:{name})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[1]) >= 6]
    for order, kind, letters, least in ((1, "access", "AKIA[A-Z0-9]+", 20), (2, "hex", "[0-9a-f]+", 24)):
        found += [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(letters, text) if len(m[0]) >= least]
    return [span for _, _, span in sorted(found)]


def test_secret_formats_of_all_documents(spark, odd):
    got = secrets.document_secrets(spark, odd).collect()
    expected = []
    for doc_id, text in _documents(spark, odd):
        spans = _formats(text)
        counts = [sum(s.startswith(kind) for s in spans) for kind in ("assign", "access", "hex")]
        expected.append(str((doc_id, *counts, hashlib.sha256(",".join(spans).encode()).hexdigest())))
    assert sorted(str(tuple(r)[:5]) for r in got) == sorted(expected)
    assert any(r.n_assign + r.n_access + r.n_hex for r in got)


def test_secret_formats_of_made_up_texts(spark):
    # All credentials here are made up for the test.
    texts = [None, "", "password=hunter42 TOKEN: 'abcdef' secret=abc", "AKIA" + "Z9" * 8, "AKIA" + "Z9" * 7, "0f" * 12 + " " + "0f" * 11,
             "api_key = " + "ab12" * 9, "ſecret=abcdef1", "é" * 5 + "passwd:zz.zz-zz", "x" * 200_000 + " apikey=qwerty9"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = rows.select("doc_id", secrets.secret_spans(F.col("text"), []).alias("s")).orderBy("doc_id").collect()
    assert [[f"{s.kind}:{s.start}:{s.end}" for s in r.s if s.kind != "guess"] for r in found] == [_formats(t or "") for t in texts]

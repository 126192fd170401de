"""Conversation repair, Merkle manifest and URL lists against plain restatements. All rows are made up for the tests."""

import random

from pyspark.sql import functions as F

from logtide.llm import conversations, manifest, urls
from tests.llm import restated

TURNS = "conv_id long, turn long, role string, text string, mark string"


def _chats(seed: int, count: int) -> list[tuple]:
    random.seed(seed)
    texts = ["Yes.", "No!", "", " \t", "cut off", "Why?", "done. ", None, "é."]
    return [(conv, random.choice([None, *range(6)]), random.choice(["system", "user", "assistant", "tool", "", None]),
             random.choice(texts), "x") for conv in [None, *range(count)] for _ in range(random.randrange(1, 5))]


def _in_order(rows: list[tuple], conv) -> list[tuple]:
    turns = [(t, " " if r is None else r, " " if x is None else x) for c, t, r, x, _ in rows if c == conv]
    return sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2].encode()))


def test_cheapest_repairs_equal_a_search_through_all_edits(spark):
    rows = _chats(3, 150)
    found = conversations.repair_reports(spark.createDataFrame(rows, TURNS)).collect()
    assert {r.conv_id for r in found} == {r[0] for r in rows} and len(found) == 151
    for row in found:
        assert tuple(row)[1:] == restated.repair(_in_order(rows, row.conv_id)), _in_order(rows, row.conv_id)


def test_repaired_turns_have_the_digest_and_roles_of_the_report(spark):
    chats = spark.createDataFrame(_chats(5, 60), TURNS)
    turns = {}
    for t in conversations.repaired_turns(chats).orderBy("conv_id", "place").collect():
        turns.setdefault(t.conv_id, []).append(t)
    for report in conversations.repair_reports(chats).collect():
        kept = turns.get(report.conv_id, [])
        assert restated.digest("\n".join(f"{t.role}:{t.text}" for t in kept)) == report.repaired_sha256
        assert "".join(t.edit for t in kept) == report.audit.replace("D", "")
        assert [t.place for t in kept] == list(range(len(kept)))


def test_a_long_conversation_with_very_long_texts(spark):
    turns = [(7, i, "user" if i % 2 == 0 else "assistant", f"{i} " + "word " * (50_000 if i == 9 else 2) + ".") for i in range(20_000)]
    report = conversations.repair_reports(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).first()
    assert (report.cost, report.audit) == (0, "K" * 20_000)
    assert report.repaired_sha256 == restated.digest("\n".join(f"{r}:{x}" for _, _, r, x in turns))


def test_no_turns(spark):
    empty = spark.createDataFrame([], TURNS)
    assert conversations.repair_reports(empty).count() == conversations.repaired_turns(empty).count() == 0


def _assert_manifest(spark, rows, block):
    table = spark.createDataFrame(rows, "lang string, id long, text string, now string")
    leaf, now = manifest.leaf_digest(F.col("id"), F.col("text")), manifest.leaf_digest(F.col("id"), F.col("now"))
    found = manifest.manifest(table, group=F.col("lang"), key=F.col("id"), leaf=leaf, current=now, block=block).select(
        "*", manifest.proof_digest(F.col("path")).alias("proof")).collect()
    expected = restated.manifest([(g, i, restated.leaf(i, t), restated.leaf(i, n)) for g, i, t, n in rows])
    assert sorted(map(repr, ((r.group, r.key, r.leaf, r.current, r.subroot, r.root, r.proof, r.folded_root) for r in found))) == \
        sorted(map(repr, ((*r[:6], restated.digest(*r[6]), r[7]) for r in expected)))
    assert all(r.verified == (r.leaf == r.current) for r in found)


def test_manifest_over_several_levels_of_blocks(spark):
    random.seed(1)
    sizes = {"en": 300, "de": 64, "fr": 65, "": 1, None: 7, "é": 4}
    rows = [(lang, i, f"text {i}", "changed" if random.random() < 0.2 else f"text {i}") for lang, n in sizes.items() for i in range(n)]
    _assert_manifest(spark, rows, 4)
    _assert_manifest(spark, rows, 1024)


def test_manifest_with_nulls_repeated_rows_and_ties(spark):
    rows = [("en", 1, "a", "a")] * 9 + [("en", 1, "b", "x"), ("en", None, None, None), ("en", None, "", ""), (None, 2, "long" * 90_000, "y")]
    _assert_manifest(spark, rows, 2)
    _assert_manifest(spark, [("en", 5, "alone", "alone")], 2)
    _assert_manifest(spark, [], 2)


RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("a.b", "/x", "block"), ("b", "/xyz", "allow"), ("b", "/xyz", "allow"),
         ("c.d", "", "allow"), ("c.d", "", "block"), ("Upper.Case", "/Q", "block")]


def test_url_verdicts(spark):
    random.seed(2)
    hosts = ["net", "example.net", "www.example.net", "notexample.net", "a.b", "q.a.b", "xa.b", "c.d", "NET", "upper.case", "b", "", "é.net", "b.", "x:8.b"]
    paths = ["", "/", "/en", "/en/", "/en/x?y=/en/", "/xyz/1#top", "/x", "?a://b", "#/", "/Q", "/q", "/\n"]
    cases = [f"{s}://{h}{p}" for s in ("http", "", "HTTPS") for h in hosts for p in paths]
    cases += [None, "", "net/", "http:/net/", "http://" + "a." * 30_000 + "net/" + "en/" * 30_000, *["http://hot.net/"] * 500]
    pages = spark.createDataFrame([(u, "mine", i) for i, u in enumerate(cases)], "url string, verdict string, id long")
    rules = spark.createDataFrame([*RULES, (None, "/", "block"), ("e.f", None, "block")], "host string, path string, verdict string")
    found = urls.judge_urls(pages, rules)
    assert found.columns == ["url", "verdict", "id", "host", "path", "rule", "verdict_1"]
    plain = [(h.lower(), p, "block" if h == "c.d" else v) for h, p, v in RULES]
    rows = found.orderBy("id").collect()
    assert [tuple(r)[3:] for r in rows] == [restated.verdict(u, plain) for u in cases] and len(rows) == len(cases)


def test_url_verdicts_without_rules_or_pages(spark):
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    pages = spark.createDataFrame([("http://a/b",)], "url string")
    assert tuple(urls.judge_urls(pages, rules, otherwise="block").first()) == ("http://a/b", "a", "/b", None, "block")
    assert urls.judge_urls(pages.limit(0), rules).count() == 0


def test_a_full_filter_passes_everything_and_changes_no_verdict(spark):
    listed = spark.range(5000).select(F.format_string("h%d.net", "id").alias("host"), F.lit("/").alias("path"))
    table = urls.entry_filter(listed, most_bytes=64)
    assert table.shape == (1, 8) and (table == -1).all()
    sparse = urls.entry_filter(listed)
    ones = sum(int(w).bit_count() for w in (sparse.view("uint64").ravel().tolist()))
    assert 0.2 < ones / (sparse.size * 64) < 0.5

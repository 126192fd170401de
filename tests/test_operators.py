"""Operators on small hand-built inputs, including odd rows."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from logtide.functions import decode_utf8, document_data, document_shape, parse_tick_line, words, wrap_document
from logtide.operators import ordered_prefix
from logtide.operators.windows import window_concat
from logtide.plans import delivery, ticks

# Ten landed lines in arrival order: a window boundary, out-of-order rows, a
# leading zero, the excluded key 1111 and its zero-padded twin, and one line
# (1,5000) that arrives after the watermark passed 31000.
F1_LINES = ["1,1000", "1111,2000", "1,9000", "1,03000", "01111,4000", "1,10000", "1,25000", "2,31000",
            "1,5000", "1,60000"]


@pytest.fixture(scope="module")
def f1_root(spark):
    root = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    t0 = dt.datetime(2026, 3, 2, 0, 0, 0)
    rows = [("/in/c1/a.txt", i + 1, t0, line) for i, line in enumerate(F1_LINES)]
    # Odd rows: the same file delivered twice, a null line and a malformed line in a later file.
    rows += rows[:3]
    rows += [("/in/c1/b.txt", 1, t0 + dt.timedelta(hours=1), None),
             ("/in/c1/b.txt", 2, t0 + dt.timedelta(hours=1), "1, 5")]
    (spark.createDataFrame(rows, "path string, line_no long, modified timestamp, line string")
     .write.parquet(str(root / "tick_lines.parquet")))
    return str(root)


def _set(df):
    return {tuple(r) for r in df.collect()}


def test_parse_edge_cases(spark):
    cases = {
        "a,5": ("a", "5", 5, None), "a,+5": ("a", "+5", 5, None), "a,5,extra": ("a", "5", 5, None),
        "a,007": ("a", "007", 7, None), "a,-5": ("a", "-5", -5, None), ",5": ("", "5", 5, None),
        "a, 5": (None, None, None, "bad_value"), "a,5.0": (None, None, None, "bad_value"),
        "a,x": (None, None, None, "bad_value"), "a,,5": (None, None, None, "bad_value"),
        '"a,b",5': (None, None, None, "bad_value"), "a": (None, None, None, "missing_field"),
        "": (None, None, None, "missing_field"), "a,": (None, None, None, "bad_value"),
        "a,9223372036854775808": (None, None, None, "bad_value"),
        "a,9223372036854775807": (None, None, None, "out_of_time_range"),
        "a,5\r": (None, None, None, "bad_value"), "a,٣": (None, None, None, "bad_value"),
        "a,253402300799999": ("a", "253402300799999", 253402300799999, None),
        "a,253402300800000": (None, None, None, "out_of_time_range"),
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "line string")
    p = parse_tick_line("line")
    got = {r.line: (r.key, r.raw, r.ms, r.reason)
           for r in df.select("line", p["key"].alias("key"), p["raw"].alias("raw"), p["ms"].alias("ms"),
                              p["reason"].alias("reason")).collect()}
    assert got.pop(None) == (None, None, None, "null_line")
    assert got == cases


def test_backfill_sums_and_concat(spark, f1_root):
    sums = _set(ticks.backfill_window_sums(spark, f1_root))
    assert {r for r in sums if r[0] == 60} == {
        (60, "01111", 0, 60000, 4000), (60, "1", 0, 60000, 53000), (60, "1", 60000, 120000, 60000),
        (60, "1111", 0, 60000, 2000), (60, "2", 0, 60000, 31000)}
    assert {(k, s, t) for (z, k, s, e, t) in sums if z == 20} == {
        ("01111", 0, 4000), ("1", 0, 28000), ("1", 20000, 25000), ("1", 60000, 60000), ("1111", 0, 2000),
        ("2", 20000, 31000)}
    concat = {(k, s, r) for (k, s, e, r) in _set(ticks.backfill_window_concat(spark, f1_root))}
    assert concat == {("01111", 0, "Start: - 4000"), ("1", 0, "Start: - 1000 - 9000 - 03000 - 5000"),
                      ("1", 10000, "Start: - 10000"), ("1", 20000, "Start: - 25000"),
                      ("1", 60000, "Start: - 60000"), ("1111", 0, "Start: - 2000"), ("2", 30000, "Start: - 31000")}


def test_concat_drops_copies_in_its_first_fold(spark, f1_root):
    # Rows made up for the test: a repeated row, equal values on two lines, an empty value, and null keys and values.
    rows = [("f", 1, "k", "5", 5), ("f", 1, "k", "5", 5), ("f", 2, "k", "5", 5), ("e", 9, "k", "", 6), ("f", 3, "k", None, 7),
            ("f", 1, None, "8", 8), ("f", 4, "n", None, 9)]
    df = spark.createDataFrame(rows, "path string, line_no long, key string, raw string, ms long").repartition(5)
    want = {("k", "Start: -  - 5 - 5"), (None, "Start: - 8"), ("n", "Start:")}
    for got in (window_concat(df, 10, ["path", "line_no"], copies=True), window_concat(df.distinct(), 10, ["path", "line_no"])):
        assert {(r.key, r.result) for r in got.collect()} == want
    plan = ticks.backfill_window_concat(spark, f1_root)._jdf.queryExecution().sparkPlan().toString()
    assert "ObjectHashAggregate" in plan and " HashAggregate" not in plan  # no aggregate, and so no shuffle, for copies alone


def test_lateness_flags_only_the_line_behind_a_closed_window(spark, f1_root):
    audit = ticks.lateness_audit(spark, f1_root).collect()
    late = [(r.line_no, r.watermark_ms) for r in audit if r.is_late]
    assert late == [(9, 31000)]
    assert len(audit) == 10
    streamed = {(k, s, r) for (k, s, e, r) in _set(ticks.tick_window_concat(spark, f1_root))}
    assert ("1", 0, "Start: - 1000 - 9000 - 03000") in streamed


def test_totals_main_and_side_outputs(spark, f1_root):
    rows = _set(ticks.backfill_window_totals(spark, f1_root))
    side = {(k, s, p) for (c, k, ki, s, e, t, p) in rows if c == "side"}
    main = {(k, s, p) for (c, k, ki, s, e, t, p) in rows if c == "main"}
    assert side == {("01111", 0, "sideout-4000"), ("1", 0, "sideout-53000"), ("1", 60000, "sideout-60000"),
                    ("1111", 0, "sideout-2000"), ("2", 30000, "sideout-31000")}
    assert main == {("1", 0, "53000"), ("1", 60000, "60000"), ("2", 30000, "31000")}


def test_collector_report_counts_odd_rows(spark, f1_root):
    (row,) = ticks.collector_quality_report(spark, f1_root).collect()
    assert (row.collector, row.day, row.files, row.lines, row.malformed, row.late, row.repeated_rows) == (
        "/in/c1", "2026-03-02", 2, 12, 2, 1, 3)


def test_text_functions(spark):
    # Made up for the test: bytes with an invalid UTF-8 byte, and log-level words.
    df = spark.createDataFrame([(bytearray(b"a\xff"), "INFO up"), (bytearray(b""), "ERROR bad INFORMATION"),
                                (None, "info up"), (bytearray(b"x"), "WARN slow"), (bytearray(b"y"), "")],
                               "v binary, line string")
    assert [r[0] for r in df.select(decode_utf8("v")).collect()] == ["a�", "", None, "x", "y"]
    kept = delivery.drop_containing(df).select("line").collect()
    assert [r.line for r in kept] == ["info up", "WARN slow", ""]
    wrapped = spark.createDataFrame([('{"k": 1}',)], "line string").select(wrap_document("line")).first()[0]
    assert wrapped == '{"data":"{\\"k\\": 1}"}'
    split = spark.createDataFrame([("a b",), ("a A",), ("  a\tb  ",)], "line string")
    counts = dict(split.select(F.explode(words("line")).alias("w")).groupBy("w").count().collect())
    assert counts == {"a": 2, "b": 1, "A": 1, "a\tb": 1}


def test_document_shapes(spark):
    # Made-up document bodies covering each stored shape.
    bodies = {'{"data":"x\\u00e9"}': ("xé", "wrapped"), '{"data":"a","host":"h"}': ("a", "extra_members"),
              '{"data":"x","k":1,"k":2}': ("x", "extra_members"), '{"data":5,"k":1,"k":2}': (None, "not_string"),
              '{"data":null}': (None, "null_data"), "{}": (None, "missing_data"),
              '{"data":{"raw":"x"}}': (None, "not_string"), '{"data":5}': (None, "not_string")}
    df = spark.createDataFrame([(b,) for b in bodies], "source string")
    got = {r[0]: (r[1], r[2]) for r in df.select("source", document_data("source"), document_shape("source")).collect()}
    assert got == bodies


def test_archive_parts_roll_at_max_bytes(spark):
    t0 = dt.datetime(2024, 1, 1, 16, 0, 0)
    rows = [("t", 0, i, t0 + dt.timedelta(seconds=i), "123456789") for i in range(5)]
    rows.append(("t", 0, 9, dt.datetime(2024, 1, 1, 15, 59, 59, 999000), "late day"))
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, line string")
    got = {r.offset: (r.day, r.hour, r.part) for r in delivery.archive_parts(df, max_bytes=20).collect()}
    assert got == {0: ("2024-01-02", 0, 0), 1: ("2024-01-02", 0, 0), 2: ("2024-01-02", 0, 1),
                   3: ("2024-01-02", 0, 1), 4: ("2024-01-02", 0, 2), 9: ("2024-01-01", 23, 0)}


@pytest.mark.parametrize("how", ["max", "sum"])
def test_ordered_prefix_matches_brute_force_with_a_hot_group(spark, how, monkeypatch):
    from logtide.operators import ordered
    from logtide.session import materialize

    pinned = []
    monkeypatch.setattr(ordered, "materialize", lambda df: pinned.append(materialize(df)) or pinned[-1])
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        group = "hot" if i % 3 == 0 else f"g{rng.randrange(40)}"
        value = None if rng.random() < 0.1 else rng.randrange(-1000, 10**12)
        rows.append((group, i, value))
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "g string, o long, v long")
    got = {r.o: r.p for r in ordered_prefix(df, ["o"], "v", "p", group_by=["g"], how=how, blocks=7).collect()}
    want = {}
    state = {}
    for g, o, v in sorted(rows, key=lambda r: (r[0], r[1])):
        prev = state.get(g)
        want[o] = prev if how == "max" else (prev or 0)
        if v is not None:
            state[g] = v if prev is None else (max(prev, v) if how == "max" else prev + v)
    assert got == want
    assert 1 <= pinned[1].count() <= 7, "at most one seed per block is broadcast"
    ungrouped = {r.o: r.p for r in ordered_prefix(df, ["o"], "v", "p", how=how, blocks=5).collect()}
    running, want_all = None, {}
    for g, o, v in sorted(rows, key=lambda r: r[1]):
        want_all[o] = running if how == "max" else (running or 0)
        if v is not None:
            running = v if running is None else (max(running, v) if how == "max" else running + v)
    assert ungrouped == want_all


def test_validation_reasons(spark):
    from logtide.plans import records

    root = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    t = dt.datetime(2026, 3, 2)
    # Made up for the test, including a deliberately corrupted (invalid UTF-8) value.
    rows = [
        (b"k", b"ok", "a", 0, 1, t, 0), (b"k", b"ok", "a", 0, 1, t, 0),          # replay, valid
        (b"k", b"x", "a", 0, 2, t, 0), (b"k", b"y", "a", 0, 2, t, 0),            # conflicting copies
        (None, None, "a", 0, 3, t, 0),                                            # tombstone
        (b"k", b"", "a", 1, 4, t, 0),                                             # empty value
        (b"k", b"\xff", "a", 1, 5, t, 0),                                        # invalid UTF-8
        (b"k", b"ok", "a", 2, 6, t, 0),                                           # partition beyond catalogue
        (b"k", b"ok", "zz", 0, 7, t, 0),                                          # unknown topic
    ]
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    spark.createDataFrame(rows, schema).write.parquet(str(root / "topic_records.parquet"))
    spark.createDataFrame([("a", 2, "json", "a", "log", 24)],
                          "topic string, partitions int, payload string, index_name string, doc_type string, "
                          "retention_hours int").write.parquet(str(root / "topics.parquet"))
    got = {(r.topic, r.partition, r.offset): (r.reason, r.copies)
           for r in records.validate_topic_records(spark, str(root)).collect()}
    assert got == {("a", 0, 2): ("conflicting_copies", 2), ("a", 0, 3): ("null_value", 1),
                   ("a", 1, 4): ("empty_value", 1), ("a", 1, 5): ("invalid_utf8", 1),
                   ("a", 2, 6): ("bad_partition", 1), ("zz", 0, 7): ("unknown_topic", 1)}


def test_window_sum_overflow_fails_or_stays_exact(spark):
    from pyspark.errors import PySparkException

    from logtide.operators import window_sums

    big = 253402300799999
    rows = spark.createDataFrame([("k", big + 0 * i) for i in range(40000)], "key string, ms long")
    with pytest.raises(Exception) as failure:
        window_sums(rows, [60]).collect()
    assert "64 bits" in str(failure.value) or isinstance(failure.value, PySparkException)
    (row,) = window_sums(rows, [60], overflow="decimal").collect()
    assert int(row.total) == big * 40000


def test_strict_parsing_fails_on_the_first_malformed_line(spark, f1_root):
    lines = spark.read.parquet(f"{f1_root}/tick_lines.parquet")
    assert ticks.valid_tick_lines(lines).count() == 10
    with pytest.raises(Exception) as failure:
        ticks.valid_tick_lines(lines, on_error="fail").count()
    assert "malformed tick line" in str(failure.value)


def test_application_time_of_log_lines(spark):
    from logtide.functions import log_event_ms

    # Made-up log lines in both formats, including a truncated JSON line.
    lines = {
        '{"ts":1772409600123,"level":"INFO","msg":"ok"}': 1772409600123,
        '{"ts":"1772409600123"}': 1772409600123,
        '{"ts":1772409600.5}': None,
        '{"ts":1772409600123,"level":"INFO","msg":"cut': None,
        '{"level":"INFO"}': None,
        "2026-03-02 08:00:00,123 ERROR [main] 订单 失败": 1772409600123,
        "2026-03-02 8:00:00,123 INFO bad hour": None,
        "plain text": None,
        "": None,
    }
    df = spark.createDataFrame([(k,) for k in lines] + [(None,)], "line string")
    got = {r[0]: r[1] for r in df.select("line", log_event_ms("line")).collect()}
    assert got.pop(None) is None
    assert got == lines

"""Bulk requests, spread cells, word trends, large landed files and archives by age. Lines and engines are made up for the tests."""

import datetime as dt
import json
from collections import Counter
from functools import partial

import pytest
from pyspark.sql import functions as F

from logtide import streaming
from logtide.operators.records import distinct_records
from logtide.plans import delivery, documents, word_trends
from logtide.sinks import bulk, cells
from logtide.sources.landed import landed_lines
from logtide.sources.tables import read_table
from logtide.sources.topics import RECORD_SCHEMA

START = dt.datetime(2026, 3, 3, 1, tzinfo=dt.timezone.utc)


def _records(spark, folder, lines, first=0, seconds=1):
    rows = [(None, bytearray(line.encode()), "t", i % 2, i, START + dt.timedelta(seconds=i * seconds), 0) for i, line in enumerate(lines, first)]
    spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(str(folder))


class FileEngine:
    """Keeps documents as files by id, fails every third request, and refuses documents with a bad word."""

    def __init__(self, folder):
        self.folder, self.count = folder, 0

    def send(self, request):
        self.count += 1
        if self.count % 3 == 1:
            raise ConnectionError("busy")
        reasons = ["bad word" if "bad" in d[3] else None for d in request]
        for document, reason in zip(request, reasons, strict=True):
            if not reason:
                (self.folder / document[2]).write_text(json.dumps(document))
        return reasons


def test_requests_keep_both_limits():
    documents = [("i", "t", str(i), "x" * size) for i, size in enumerate([5, 5, 5, 100, 1, 1, 1, 1])]
    found = list(bulk.requests(documents, 3, 20))
    assert [len(r) for r in found] == [2, 1, 1, 3, 1] and sum(found, []) == documents
    assert list(bulk.requests([], 3, 20)) == []


def test_bulk_stream_stores_and_refuses_across_a_restart(spark, tmp_path):
    engine, src = tmp_path / "engine", tmp_path / "src"
    engine.mkdir()
    lines = [f"line {i} {'bad' if i % 7 == 0 else 'good'}" for i in range(60)]
    refused = f"file:{tmp_path}/refused"
    for part in (slice(0, 40), slice(40, 60)):
        _records(spark, src, lines[part], part.start)
        streaming.start_bulk_index(spark, "t", partial(FileEngine, engine), refused, str(tmp_path / "chk"), index_name="i", doc_type="log",
                                   requests={"max_documents": 7, "wait_s": 0}, records_folder=str(src), available_now=True).awaitTermination()
    stored = [json.loads(p.read_text()) for p in engine.iterdir()]
    assert Counter(d[3] for d in stored) == Counter(line for line in lines if "good" in line)
    kept = streaming.refused_documents(refused).read(spark).collect()
    assert Counter((r.data, r.reason) for r in kept) == Counter((line, "bad word") for line in lines if "bad" in line)


def test_an_engine_that_stays_down_fails_the_load(spark):
    class Down:
        def send(self, request):
            raise ConnectionError("down")

    rows = spark.createDataFrame([("i", "t", "1", "x")], "index_name string, doc_type string, doc_id string, data string")
    with pytest.raises(Exception, match="down"):
        bulk.send_documents(rows, Down, attempts=2, wait_s=0).collect()


def test_bulk_rehearsal_reports_every_document(spark, sf001):
    small, large = (delivery.bulk_index_logs(spark, sf001, 500, max_documents=n) for n in (3, 1000))
    rows = small.collect()
    assert Counter(map(tuple, rows)) == Counter(map(tuple, large.collect()))
    single = delivery.ingest_logs_to_index(spark, sf001, "prod-app-text").select("index_name", "doc_type", "doc_id").collect()
    assert {tuple(r) for r in single} == {tuple(r)[:3] for r in rows if r.index_name == "app-text"}
    assert all((r.status, r.reason) == (("refused", "too_large") if len(r.data.encode()) > 500 else ("stored", None)) for r in rows)


def test_spread_cells_balance_every_hour_and_read_back_in_time_order(spark, sf001, tmp_path):
    spread = delivery.logs_to_spread_cells(spark, sf001)
    plain = delivery.logs_to_cells(spark, sf001)
    assert Counter(map(tuple, spread.select("time_key", "family", "qualifier", "value").collect())) == Counter(map(tuple, plain.collect()))
    rows = spread.select("row_key", "time_key", "key_range").collect()
    in_order = [r.key_range for r in sorted(rows, key=lambda r: r.row_key)]
    assert in_order == sorted(in_order)
    hours = Counter(int(r.time_key.split("-")[0]) // 3_600_000 for r in rows)
    for (_, hour), n in Counter((r.key_range, int(r.time_key.split("-")[0]) // 3_600_000) for r in rows).items():
        assert abs(n - hours[hour] / 5) <= hours[hour] / 50 + 50
    table = f"file:{tmp_path}/cells"
    cells.upsert_cells(spread, table)
    times = sorted(int(r.time_key.split("-")[0]) for r in rows)
    low, high = times[len(times) // 3], times[len(times) // 2]
    got = [r.time_key for r in cells.read_time_span(spark, table, low, high).collect()]
    assert got == [f"{a}-{b}-{c}" for a, b, c in sorted(tuple(map(int, r.time_key.split("-"))) for r in rows) if low <= a < high]


def test_frequent_words_stay_within_their_error(spark, sf001):
    k = 10
    found = word_trends.frequent_words_over_time(spark, sf001, k=k).collect()
    lines = delivery.topic_lines(distinct_records(read_table(spark, sf001, "topic_records").where("topic = 'prod-app-json'")))
    true = {}
    for day, text in lines.select(F.date_format(F.col("timestamp") + F.expr("interval 8 hours"), "yyyy-MM-dd"), "line").collect():
        monday = dt.date.fromisoformat(day) - dt.timedelta(days=dt.date.fromisoformat(day).weekday())
        for period in (("day", day), ("week", str(monday))):
            true.setdefault(period, Counter()).update(w for w in text.split(" ") if w)
    assert {(r.period, r.period_start) for r in found} == set(true)
    for period, counts in true.items():
        rows = sorted((r for r in found if (r.period, r.period_start) == period), key=lambda r: r["rank"])
        total, least = sum(counts.values()), counts.most_common(k)[-1][1]
        assert [r["rank"] for r in rows] == list(range(1, min(k, len(counts)) + 1))
        assert [(-r.est_count, r.word) for r in rows] == sorted((-r.est_count, r.word) for r in rows)
        assert all(abs(r.est_count - counts[r.word]) <= total / 1000 for r in rows)
        assert {w for w, n in counts.items() if n > least + total / 500} <= {r.word for r in rows}


def test_word_summaries_of_a_stream_answer_without_the_lines(spark, tmp_path):
    table = f"file:{tmp_path}/summaries"
    for part in range(2):
        _records(spark, tmp_path / "src", ["a b b", "b c", "a"] * 20, part * 60, seconds=400)
        streaming.start_word_summaries(spark, "t", table, str(tmp_path / "chk"), records_folder=str(tmp_path / "src"),
                                       available_now=True).awaitTermination()
    top = word_trends.frequent_words(streaming.word_summaries(table).read(spark), 2).where("period = 'week'").orderBy("rank").collect()
    assert [(r.word, r.est_count) for r in top] == [("b", 120), ("a", 80)]


def test_one_large_landed_file_is_read_in_ranges_with_its_line_numbers(spark, tmp_path):
    lines = [f"{i},{'x' * (i % 50)}\r" if i % 9 == 0 else f"{i}," if i % 5 else "" for i in range(20_000)]
    (tmp_path / "large.txt").write_bytes("\n".join([*lines, ""]).encode())
    (tmp_path / "no newline.txt").write_text("only")
    (tmp_path / "empty.txt").write_text("")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        landed = landed_lines(spark, str(tmp_path))
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 8
        rows = landed.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    large = sorted((r.line_no, r.line) for r in rows if r.path.endswith("large.txt"))
    assert large == list(enumerate(lines, 1))
    assert [(r.line_no, r.line) for r in rows if not r.path.endswith("large.txt")] == [(1, "only")]


def test_archive_by_age_keeps_one_file_per_day_and_part(spark, tmp_path):
    root = tmp_path / "archive"
    for part in range(2):
        _records(spark, tmp_path / "src", [f"line {i}" for i in range(part * 10, part * 10 + 10)], part * 10, seconds=1000)
        streaming.archive_topic(spark, "t", str(root), str(tmp_path / "chk"), max_age_s=3600, records_folder=str(tmp_path / "src"))
    files = {p.parent.name: p.read_text().split() [1::2] for p in root.glob("day=2026-03-03/part=*/part-*")}
    assert sum(len(x) for x in files.values()) == 20 and len(files) == len(list(root.glob("day=*/part=*/part-*")))
    assert files["part=0"] == ["0", "1", "2", "3"] and files["part=3"] == ["10", "11", "12", "13"]


def test_top_documents_are_cut_before_the_shuffle(spark, sf001):
    plan = documents.top_documents_per_index(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    exchange = plan.index("Exchange hashpartitioning")
    assert "WindowGroupLimit" in plan[:exchange] and "WindowGroupLimit" in plan[exchange:]

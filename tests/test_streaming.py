"""Streaming jobs: replay, restart from the checkpoint, and sink round trips."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from logtide import sinks, streaming
from logtide.plans import delivery, ticks
from logtide.sources.landed import landed_lines
from logtide.sources.topics import RECORD_SCHEMA
from tests import brute


def _scratch() -> Path:
    return Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def _land_files(root: str, folder: Path) -> list[Path]:
    """Write each landed file of a tick_lines table as a text file with its modification time."""
    by_path: dict[str, dict] = {}
    for r in brute.rows(root, "tick_lines"):
        f = by_path.setdefault(r["path"], {"modified": r["modified"], "lines": {}})
        f["lines"][r["line_no"]] = r["line"] if r["line"] is not None else ""
    folder.mkdir(parents=True, exist_ok=True)
    files = []
    for path, f in sorted(by_path.items(), key=lambda kv: (kv[1]["modified"], kv[0])):
        target = folder / path.strip("/").replace("/", "__")
        body = "\n".join(f["lines"][n] for n in sorted(f["lines"])) + "\n"
        target.write_bytes(body.encode("utf-8"))
        stamp = f["modified"].timestamp()
        os.utime(target, (stamp, stamp))
        files.append(target)
    return files


@pytest.mark.parametrize("kind,job", [("sums", ticks.tick_window_sums), ("concat", ticks.tick_window_concat),
                                      ("totals", ticks.tick_window_totals_with_side_output)])
def test_tick_window_stream_equals_batch_after_restart(spark, kind, job):
    work = _scratch()
    all_files = _land_files(str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001"), work / "all")
    incoming = work / "incoming"
    incoming.mkdir()
    half = len(all_files) // 2
    for f in all_files[:half]:
        os.link(f, incoming / f.name)
    out, chk = str(work / "out"), str(work / "chk")
    streaming.start_tick_windows(spark, str(incoming), out, chk, kind, available_now=True).awaitTermination()
    still_open = streaming.open_tick_windows(spark, chk, kind)
    assert still_open.count() > 0
    for f in all_files[half:]:
        os.link(f, incoming / f.name)
    # Restart from the same checkpoint: only the new files are processed, and open windows go on growing.
    streaming.start_tick_windows(spark, str(incoming), out, chk, kind, available_now=True).awaitTermination()
    windows = spark.read.parquet(out).unionByName(streaming.open_tick_windows(spark, chk, kind))

    table_root = work / "tables"
    landed_lines(spark, str(work / "all")).write.parquet(str(table_root / "tick_lines.parquet"))
    want = job(spark, str(table_root)).select(*windows.columns)
    assert Counter(tuple(r) for r in windows.collect()) == Counter(tuple(r) for r in want.collect())


def test_tick_quarantine_stream_and_text_windows(spark, small_root):
    work = _scratch()
    _land_files(small_root, work / "in")
    out = str(work / "bad")
    streaming.start_tick_quarantine(spark, str(work / "in"), out, str(work / "chk"), "totals", available_now=True).awaitTermination()
    landed = landed_lines(spark, str(work / "in"))
    bad = spark.read.parquet(out)
    assert bad.where("reason = 'bad_key'").count() > 0
    assert bad.where("reason <> 'bad_key'").count() == ticks.bad_tick_lines(landed).count()
    text = str(work / "text")
    streaming.start_tick_windows(spark, str(work / "in"), text, str(work / "chk2"), "totals", text=True, max_files_per_trigger=100,
                                 available_now=True).awaitTermination()
    lines = spark.read.text(text)
    assert lines.count() > 0 and lines.where("target = 'side' and value not like 'sideout-%'").count() == 0


def _records_folder(root: str, folder: Path, parts: int = 3) -> list[Path]:
    table = pq.read_table(Path(root) / "topic_records.parquet")
    folder.mkdir(parents=True, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        p = folder / f"part-{i}.parquet"
        pq.write_table(table.slice(i * step, step), p)
        paths.append(p)
    return paths


@pytest.fixture(scope="module")
def small_root():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


def test_relay_stream_restarts_without_repeats(spark, small_root):
    work = _scratch()
    staged = _records_folder(small_root, work / "src_all")
    src = work / "src"
    src.mkdir()
    os.link(staged[0], src / staged[0].name)
    out, chk = str(work / "out"), str(work / "chk")
    streaming.start_relay(spark, "prod-app-json", out, chk, records_folder=str(src), available_now=True).awaitTermination()
    for p in staged[1:]:
        os.link(p, src / p.name)
    streaming.start_relay(spark, "prod-app-json", out, chk, records_folder=str(src), available_now=True).awaitTermination()
    got = Counter(r.value for r in spark.read.text(out).collect())
    want = Counter()
    for row in delivery.relay_logs_to_text(spark, small_root).collect():
        want.update(row.line.split("\n"))
    assert got == want


def test_index_ingest_upserts_by_position(spark, small_root):
    work = _scratch()
    _records_folder(small_root, work / "src")
    index = str(work / "index")
    topics = f"{small_root}/topics.parquet"
    q = streaming.start_ingest_to_index(spark, "prod-app-json", index, str(work / "chk"),
                                        records_folder=str(work / "src"), topics_table=topics, available_now=True)
    q.awaitTermination()
    observed = [p["observedMetrics"]["ingest"] for p in q.recentProgress if p.get("observedMetrics")]
    nulls = sum(1 for r in brute.rows(small_root, "topic_records") if r["topic"] == "prod-app-json" and r["value"] is None)
    assert sum(m["null_values"] for m in observed) == nulls
    assert sum(m["records"] for m in observed) == sum(
        1 for r in brute.rows(small_root, "topic_records") if r["topic"] == "prod-app-json")
    # A second consumer replaying the topic from the start adds no documents.
    streaming.start_ingest_to_index(spark, "prod-app-json", index, str(work / "chk2"),
                                    records_folder=str(work / "src"), topics_table=topics,
                                    available_now=True).awaitTermination()
    stored = sinks.read_index(spark, index)
    want = delivery.ingest_logs_to_index(spark, small_root)
    assert stored.count() == stored.select("doc_id").distinct().count()
    assert Counter(tuple(r) for r in stored.collect()) == Counter(tuple(r) for r in want.collect())


def test_cells_rerun_leaves_cells_unchanged(spark, small_root):
    table = str(_scratch() / "cells")
    cells = delivery.logs_to_cells(spark, small_root)
    first = sinks.upsert_cells(cells, table)
    again = sinks.upsert_cells(cells, table)
    assert first == cells.count() and again == 0
    current = Counter(tuple(r) for r in sinks.read_current_cells(spark, table).collect())
    assert current == Counter(tuple(r) for r in cells.collect())


def test_relational_rows_bind_values(spark):
    # Made-up lines with quotes, a SQL fragment, backslashes, newlines and non-ASCII text.
    lines = ["O'Brien", "O'Brien", "x'); DROP TABLE logs; --", "back\\slash", "two\nlines", "订单 ✓", ""]
    df = spark.createDataFrame([(s,) for s in lines], "name string")
    url = "jdbc:derby:memory:logtide_rows;create=true"
    sinks.append_rows(df, url, "logs", column_type="VARCHAR(32672)")
    back = spark.read.jdbc(url, "logs").collect()
    assert Counter(r[0] for r in back) == Counter(lines)


def test_sequence_files_read_back(spark, small_root):
    path = str(_scratch() / "seq")
    pairs = delivery.archive_sequence_files(spark, small_root)
    sinks.write_sequence_file(pairs, path)
    back = sinks.read_sequence_file(spark, path)
    assert Counter(tuple(r) for r in back.collect()) == Counter(tuple(r) for r in pairs.select("k", "line").collect())
    assert sinks.round_trip_differences(pairs, path).count() == 0
    header = next(p for p in Path(path).glob("part-*")).read_bytes()[:200]
    assert b"org.apache.hadoop.io.IntWritable" in header and b"org.apache.hadoop.io.Text" in header


def test_archive_stream_and_compaction(spark, small_root):
    work = _scratch()
    _records_folder(small_root, work / "src")
    staging, root = str(work / "staging"), str(work / "archive")
    streaming.start_archive(spark, "prod-app-json", staging, str(work / "chk"), records_folder=str(work / "src"),
                            available_now=True).awaitTermination()
    streaming.compact_archive(spark, staging, root, max_bytes=4096)
    want = delivery.archive_parts(delivery.topic_lines(
        spark.read.parquet(f"{small_root}/topic_records.parquet").where("topic = 'prod-app-json'")), max_bytes=4096)
    expected: dict[tuple, list] = {}
    for r in sorted(want.collect(), key=lambda r: (r.timestamp, r.partition, r.offset)):
        expected.setdefault((r.day, str(r.hour), str(r.part)), []).append(r.line)
    files = list(Path(root).glob("day=*/hour=*/part=*/part-*.txt"))
    assert len(files) == len(expected)
    for f in files:
        day, hour, part = (p.name.split("=", 1)[1] for p in (f.parents[2], f.parents[1], f.parent))
        assert f.read_text(encoding="utf-8") == "".join(line + "\n" for line in expected[(day, hour, part)])
        assert len(f.read_bytes()) <= 4096 + max(len(x.encode()) + 1 for x in expected[(day, hour, part)])


def test_topic_tick_stream_waits_for_the_slowest_partition(spark):
    work = _scratch()
    src = work / "src"
    src.mkdir()
    schema = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
                        ("partition", pa.int32()), ("offset", pa.int64()),
                        ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32())])

    def batch(name, rows):
        cols = list(zip(*[(None, v.encode(), "prod-ticks", p, o, dt_at(o), 0) for p, o, v in rows]))
        pq.write_table(pa.Table.from_arrays([pa.array(c, type=f.type) for c, f in zip(cols, schema)], schema=schema),
                       src / name)
        # Files are read oldest first; give each a distinct, increasing modification time.
        stamp = 1_800_000_000 + int(name.split(".")[0]) * 60
        os.utime(src / name, (stamp, stamp))

    def dt_at(o):
        return dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=o)

    # Made-up tick records. Partition 0 runs ahead to 130 s while partition 1 stays at 5 s, so no window closes yet.
    batch("0.parquet", [(0, 0, "a,1000"), (0, 1, "a,61000"), (0, 2, "a,130000"), (1, 0, "a,2000"),
                        (1, 1, "b,5000"), (1, 2, "b,5000")])
    # Partition 1 catches up, and a replayed record follows. The next batch emits the first windows; then comes a late line.
    batch("1.parquet", [(1, 3, "b,70000"), (1, 4, "a,125000"), (1, 2, "b,5000")])
    batch("2.parquet", [(0, 3, "z,999000"), (1, 5, "z,999000")])
    batch("3.parquet", [(1, 6, "a,3000")])
    out, chk = str(work / "out"), str(work / "chk")
    streaming.start_topic_tick_window_sums(spark, "prod-ticks", 2, out, chk, records_folder=str(src), available_now=True,
                                 max_files_per_trigger=1).awaitTermination()
    got = {(r.key, r.window_start_ms): (r.total, r.lines) for r in spark.read.parquet(out).collect()}
    assert got[("a", 0)] == (3000, 2)        # 1000 + 2000; the line at 3000 came after the window was emitted
    assert got[("b", 0)] == (10000, 2)       # the replay of (1, 2) is not counted twice
    assert got[("a", 60000)] == (61000, 1)
    assert ("z", 960000) not in got          # still open at end of input


def test_topic_tick_stream_counts_lines_of_open_windows(spark):
    work = _scratch()
    (work / "src").mkdir()
    # Made-up tick records: the line at 10 s comes when the watermark is at 32 s, and its window is open. One is a replay.
    for i, rows in enumerate([[(0, "a,32000")], [(1, "a,10000"), (0, "a,32000")], [(1, "a,10000"), (2, "a,200000")]]):
        frame = spark.createDataFrame([(None, v.encode(), "ticks", 0, o, dt.datetime(2026, 3, 2), 0) for o, v in rows],
                                      RECORD_SCHEMA)
        pq.write_table(frame.toArrow(), work / "src" / f"{i}.parquet")
        os.utime(work / "src" / f"{i}.parquet", (1_800_000_000 + i * 60,) * 2)
    streaming.start_topic_tick_window_sums(spark, "ticks", 1, str(work / "out"), str(work / "chk"), available_now=True,
                                           records_folder=str(work / "src"), max_files_per_trigger=1).awaitTermination()
    assert [(r.key, r.total, r.lines) for r in spark.read.parquet(str(work / "out")).collect()] == [("a", 42000, 2)]


def test_archive_takes_late_lines_once(spark):
    work = _scratch()
    src, root = work / "src", work / "archive"
    src.mkdir()

    def archive(name, rows):
        # Made-up lines of one hour.
        frame = spark.createDataFrame([(None, v.encode(), "t", 0, o, dt.datetime(2026, 3, 2, 5, o), 0) for o, v in rows],
                                      RECORD_SCHEMA)
        pq.write_table(frame.toArrow(), src / name)
        streaming.archive_topic(spark, "t", str(root), str(work / "chk"), max_bytes=8, records_folder=str(src))
        return {f.parent.name: f.read_text() for f in root.glob("day=*/hour=*/part=*/part-*")}

    first = archive("0.parquet", [(1, "one"), (2, "two"), (4, "four")])
    assert first == {"part=0": "one\ntwo\n", "part=1": "four\n"}
    late = archive("1.parquet", [(3, "three"), (2, "two")])
    assert late == first | {"part=2": "three\n"}
    # A run that stopped after it had listed its records is completed by the next one.
    for done in root.glob("_places/run=*/_done"):
        done.unlink()
    assert archive("2.parquet", [(4, "four")]) == late


def test_cells_stream_rerun_changes_nothing(spark, small_root):
    work = _scratch()
    _records_folder(small_root, work / "src")
    table = str(work / "cells")
    for chk in ("chk", "chk-replay"):
        streaming.start_cells(spark, "prod-app-json", table, str(work / chk), records_folder=str(work / "src"),
                              available_now=True).awaitTermination()
    want = delivery.logs_to_cells(spark, small_root)
    assert spark.read.parquet(f"{table}/runs=*").count() == want.count()
    assert Counter(tuple(r) for r in sinks.read_current_cells(spark, table).collect()) == Counter(
        tuple(r) for r in want.collect())


def test_relational_stream_appends_every_line(spark, small_root):
    work = _scratch()
    _records_folder(small_root, work / "src")
    url = "jdbc:derby:memory:logtide_stream;create=true"
    streaming.start_relational_rows(spark, "prod-app-json", url, "lines", str(work / "chk"),
                                    records_folder=str(work / "src"), available_now=True,
                                    column_type="VARCHAR(32672)").awaitTermination()
    got = Counter(r[0] for r in spark.read.jdbc(url, "lines").collect())
    assert got == Counter(r.name for r in delivery.logs_to_relational_rows(spark, small_root).collect())


def test_archive_compaction_by_day_keeps_other_days(spark, small_root):
    work = _scratch()
    _records_folder(small_root, work / "src")
    staging, root = str(work / "staging"), str(work / "archive")
    streaming.start_archive(spark, "prod-app-json", staging, str(work / "chk"), records_folder=str(work / "src"),
                            available_now=True).awaitTermination()
    days = sorted(str(r.day) for r in spark.read.parquet(staging).select("day").distinct().collect())
    streaming.compact_archive(spark, staging, root, days=days[:1])
    streaming.compact_archive(spark, staging, root, days=days[1:])
    streaming.compact_archive(spark, staging, root, days=days[:1])  # nothing new, nothing added
    written = sorted({p.parent.parent.parent.name.split("=", 1)[1] for p in Path(root).glob("day=*/hour=*/part=*/part-*")})
    assert written == days
    lines = sum(len(p.read_text(encoding="utf-8").split("\n")) - 1 for p in Path(root).glob("day=*/hour=*/part=*/part-*"))
    assert lines == delivery.archive_sequence_files(spark, small_root).count()


def test_table_writers_never_replace_data(spark):
    target = str(_scratch() / "t")
    df = spark.range(3)
    sinks.write_table(df, target)
    with pytest.raises(Exception):
        sinks.write_table(df, target)
    with pytest.raises(ValueError):
        sinks.write_table(df, target, mode="overwrite")
    sinks.write_table(df, target, mode="append")
    assert spark.read.parquet(target).count() == 6

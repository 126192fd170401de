"""Inputs that are easy to lose and writes that are easy to repeat."""

import os

from pyspark.sql import functions as F

from logtide.functions.text import log_event_ms
from logtide.sinks.cells import upsert_cells
from logtide.sinks.index import read_index, upsert_documents
from logtide.sources.landed import landed_lines, landed_lines_stream


def test_stream_reads_subfolders_and_very_old_files(spark, tmp_path):
    landing, out, checkpoint = tmp_path / "in", str(tmp_path / "out"), str(tmp_path / "chk")
    (landing / "collector-1").mkdir(parents=True)

    def drain():
        lines = landed_lines_stream(spark, str(landing))
        query = lines.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint).trigger(
            availableNow=True).start()
        query.awaitTermination(120)

    (landing / "collector-1" / "a.txt").write_text("1,1000\n")
    drain()
    (landing / "old.txt").write_text("2,2000\n")
    os.utime(landing / "old.txt", (0, 0))  # as some archives unpack
    drain()
    expected = sorted(r.line for r in landed_lines(spark, str(landing)).collect())
    assert sorted(r.line for r in spark.read.parquet(out).collect()) == expected == ["1,1000", "2,2000"]


def test_index_keeps_one_copy_and_takes_changes(spark, tmp_path):
    root = f"file:{tmp_path}/index"
    schema = "index_name string, doc_type string, doc_id string, data string, source string"
    docs = spark.createDataFrame([("i", "log", "a", "old", "{}"), ("i", "log", "b", None, "{}")], schema)
    assert upsert_documents(docs, root) == 2 and upsert_documents(docs, root) == 0
    assert upsert_documents(docs.withColumn("data", F.lit("new")).where("doc_id = 'a'"), root) == 1
    assert {(r.doc_id, r.data) for r in read_index(spark, root).collect()} == {("a", "new"), ("b", None)}


def test_cells_are_stored_once_under_a_file_address(spark, tmp_path):
    cells = spark.createDataFrame([("1", "cf", "data", bytearray(b"x"))], "row_key string, family string, qualifier string, value binary")
    assert [upsert_cells(cells, f"file:{tmp_path}/cells") for _ in range(2)] == [1, 0]


def test_impossible_dates_are_unparsed(spark):
    lines = spark.createDataFrame([("2026-02-30 10:00:00,000 x",), ("2026-03-02 08:00:00,500 x",)], "line string")
    assert [r[0] for r in lines.select(log_event_ms("line")).collect()] == [None, 1772409600500]

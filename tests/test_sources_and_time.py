"""Landed-file line numbering, and time results that ignore the session time zone."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from logtide.functions import local_day, local_hour, utc_floor
from logtide.plans import records
from logtide.sources.landed import landed_lines


def test_landed_lines_keep_numbers_and_odd_endings(spark):
    folder = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    # Made-up landed files: a trailing CR, an empty line, no final newline, an empty file.
    (folder / "a.txt").write_bytes(b"1,1000\r\n\n2,2000")
    (folder / "b.txt").write_bytes(b"3,3000\n")
    (folder / "c.txt").write_bytes(b"")
    os.utime(folder / "a.txt", (1_000_000_000, 1_000_000_000))
    got = {(Path(r.path).name, r.line_no): r.line for r in landed_lines(spark, str(folder)).collect()}
    assert got == {("a.txt", 1): "1,1000\r", ("a.txt", 2): "", ("a.txt", 3): "2,2000", ("b.txt", 1): "3,3000"}
    modified = landed_lines(spark, str(folder)).where(F.col("path").endswith("a.txt")).first().modified
    assert modified.replace(tzinfo=None) == dt.datetime(2001, 9, 9, 1, 46, 40)


def test_time_buckets_ignore_the_session_zone(spark, sf001):
    stamps = [dt.datetime(2026, 3, 2, 15, 59, 59), dt.datetime(2026, 3, 2, 16, 0, 0), dt.datetime(2026, 3, 8, 23, 30)]
    df = spark.createDataFrame([(s,) for s in stamps], "ts timestamp")
    cols = [local_day("ts", "Asia/Shanghai"), local_hour("ts", "Asia/Shanghai"), local_day("ts"),
            F.unix_micros(utc_floor("ts", 3_600_000_000))]
    before = df.select(*cols).collect()
    rates_before = sorted(map(tuple, records.ingest_rate_per_minute(spark, sf001).collect()))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df2 = spark.createDataFrame([(s,) for s in stamps], "ts timestamp")
        # The same instants, rebuilt from epoch micros so the zone change cannot move them.
        same = df.select(F.unix_micros("ts").alias("us")).select(F.timestamp_micros("us").alias("ts"))
        after = same.select(*cols).collect()
        rates_after = sorted(map(tuple, records.ingest_rate_per_minute(spark, sf001).collect()))
        assert df2.count() == 3
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
    assert [r[0] for r in before] == ["2026-03-02", "2026-03-03", "2026-03-09"]
    assert [r[1] for r in before] == [23, 0, 7]
    assert rates_before == rates_after

"""Greedy parts and merged watermarks against plain loops. All records are made up for the tests."""

import datetime as dt
import random

import pytest

from logtide.operators.cuts import greedy_parts
from logtide.plans import delivery, topic_ticks
from logtide.sources.topics import RECORD_SCHEMA


def _loop(rows, max_size, max_span):
    """(at, n, size) in order -> the part of each row and when it began."""
    out, part, start, held = [], -1, None, 0
    for at, _, size in rows:
        if start is None or held >= max_size or at - start >= max_span:
            part, start, held = part + 1, at, 0
        held += size
        out.append((part, start))
    return out


@pytest.mark.parametrize("max_size,max_span", [(40, 10**6), (10**9, 50), (60, 30), (1, 1), (10**9, 10**6)])
def test_parts_equal_a_loop(spark, max_size, max_span):
    random.seed(max_size)
    rows = []
    for day, count in (("hot", 700), ("calm", 40), ("one", 1)):
        at = 0
        for n in range(count):
            at += random.choice([0, 0, 1, 2, 3, 60 if day == "calm" else 5])
            rows.append((day, at, n, random.randrange(1, 25)))
    parts = greedy_parts(spark.createDataFrame(rows, "day string, at long, n long, size long"), "day", ["at", "n"], size="size", at="at",
                         max_size=max_size, max_span=max_span)
    got = {(r.day, r.n): (r.part, r.part_start) for r in parts.collect()}
    for day in ("hot", "calm", "one"):
        own = [r[1:] for r in rows if r[0] == day]
        assert [got[day, n] for n in range(len(own))] == _loop(own, max_size, max_span)


def test_archive_parts_close_an_hour_after_their_first_record(spark, tmp_path):
    def stored(name, minutes, text):
        start = dt.datetime(2026, 3, 3, 1, tzinfo=dt.timezone.utc)
        rows = [(None, bytearray(text), "t", 0, i, start + dt.timedelta(minutes=m), 0) for i, m in enumerate(minutes)]
        spark.createDataFrame(rows * 2, RECORD_SCHEMA).write.parquet(f"{tmp_path}/{name}/topic_records.parquet")
        return f"{tmp_path}/{name}"

    by_age = delivery.archive_logs_by_size_or_age(spark, stored("age", [0, 10, 65, 70, 130], b"x"), "t")
    assert [(r.part, r.part_start.minute) for r in by_age.orderBy("offset").collect()] == [(0, 0), (0, 0), (1, 5), (1, 5), (2, 10)]
    by_size = delivery.archive_logs_by_size_or_age(spark, stored("size", [0] * 5, b"12345678"), "t", max_bytes=20)
    assert [r.part for r in by_size.orderBy("offset").collect()] == [0, 0, 0, 1, 1]


@pytest.mark.parametrize("partitions,missing", [(1000, 0), (3, 0), (3, 1), (1, 0)])
def test_merged_watermark_of_many_partitions(spark, partitions, missing):
    random.seed(partitions)
    start, rows = dt.datetime(2026, 3, 3, tzinfo=dt.timezone.utc), []
    for offset in range(6000):
        partition = random.randrange(partitions - missing)
        value = f"k,{offset * 1000 + random.randrange(-90_000, 90_000)}" if random.random() < 0.95 else "k,x"
        rows.append((None, bytearray(value.encode()), "ticks", partition, offset, start + dt.timedelta(milliseconds=offset // 3), 0))
    audit = topic_ticks.merged_watermark_audit(spark.createDataFrame(rows, RECORD_SCHEMA), partitions, "ticks", delay_ms=5)
    got = {r.offset: (r.watermark_ms, r.is_late) for r in audit.collect()}
    high, expected = dict.fromkeys(range(partitions), 0), {}
    for _, value, _, partition, offset, _, _ in sorted(rows, key=lambda r: (r[5], r[3], r[4])):
        if value.endswith(b"x"):
            continue
        ms, mark = int(value.split(b",")[1]), min(high.values()) - 5
        expected[offset] = (mark, ms // 60_000 * 60_000 + 59_999 <= mark)
        high[partition] = max(high[partition], ms)
    assert got == expected

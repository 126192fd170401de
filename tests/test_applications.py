"""Application log lines read into fields, and the error reports over them, against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import Counter, defaultdict
from zoneinfo import ZoneInfo

import pytest

from logtide.plans import applications, delivery
from logtide.sources.tables import read_table

UTC = dt.timezone.utc
TEXT = re.compile(r"(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}) (\S+) +\[([^\]]*)\] (\S+) - \[([^\]]*)\] (.*)", re.S | re.A)


def read_line(line: str):
    """(time, level, service, thread, logger, msg, host, trace_id), or None when the line is unreadable."""
    try:
        body = json.loads(line)
    except ValueError:
        match = TEXT.fullmatch(line)
        if not match:
            return None
        when, level, thread, logger, service, msg = match.groups()
        try:
            local = dt.datetime.strptime(when + "000", "%Y-%m-%d %H:%M:%S,%f").replace(tzinfo=ZoneInfo("Asia/Shanghai"))
        except ValueError:
            return None
        return local.astimezone(UTC), level, service, thread, logger, msg, None, None
    needed = ["level", "service", "thread", "logger", "msg"]
    if not isinstance(body, dict) or type(body.get("ts")) is not int or any(type(body.get(n)) is not str for n in needed):
        return None
    time = dt.datetime.fromtimestamp(0, UTC) + dt.timedelta(milliseconds=body["ts"])
    return (time, *(body[n] for n in needed), *(v if isinstance(v := body.get(n), str) else None for n in ("host", "trace_id")))


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_log_table_and_error_reports_match_plain_python(spark, request, tables):
    root = request.getfixturevalue(tables)
    records = read_table(spark, root, "topic_records").where("topic <> 'prod-ticks' and value is not null")
    values = {(r.topic, r.partition, r.offset): bytes(r.value).decode("utf-8", "replace") for r in records.collect()}
    want = {place: read_line(line) for place, line in values.items()}
    got = {}
    table = applications.structured_log_table(spark, root)
    for r in table.withColumn("event_time", table["event_time"].cast("decimal(20,6)")).collect():
        assert r.readable == (r.level is not None) and r[:3] not in got
        got[r[:3]] = (dt.datetime.fromtimestamp(0, UTC) + dt.timedelta(microseconds=int(r.event_time * 10**6)), *r[5:]) if r.readable else None
    # Fields stand in the table as level, service, thread, logger, msg, host, trace_id.
    assert got == want

    errors = {place: f for place, f in want.items() if f and f[1] == "ERROR"}
    groups, per_window = defaultdict(list), Counter()
    for place, f in errors.items():
        groups[re.sub("[0-9]+", "#", f[5].split("\n")[0])].append((f[0], place, f[5], f[2]))
        per_window[f[2], int(f[0].timestamp()) // 600 * 600] += 1
    signatures = {r.signature: (r.records, r.services, r.example) for r in applications.error_signatures(spark, root).collect()}
    assert signatures == {s: (len(g), len({x[3] for x in g}), min(g)[2]) for s, g in groups.items()}

    alerts = applications.error_burst_alerts(spark, root, factor=3, min_errors=2)
    start = alerts["window_start"].cast("long").alias("start")
    got_alerts = {(r.service, r.start): (r.errors, r.previous_hour, r.is_alert)
                  for r in alerts.select("service", start, "errors", "previous_hour", "is_alert").collect()}
    want_alerts = {}
    for (service, at), n in per_window.items():
        before = sum(per_window.get((service, at - 600 * k), 0) for k in range(1, 7))
        want_alerts[service, at] = (n, before, n >= 2 and n > 3 * before / 6)
    assert got_alerts == want_alerts


def test_odd_lines(spark):
    """Lines made up for the test: impossible times, wrong types and text after the object are unreadable."""
    whole = '{"ts":1000,"level":"INFO","service":"s","thread":"t","logger":"l","msg":"a\\nb","host":7}'
    lines = [whole, whole + " x", whole + "," + whole, whole.replace("1000", '"1000"'), whole.replace('"s"', "null"), "[]", "",
             "2026-02-30 10:00:00,000 INFO [t] l - [s] m", "2026-02-28 10:00:60,000 INFO [t] l - [s] m",
             "2026-02-28 08:00:00,001 WARN   [] l - []  m\nn", whole.replace("1000", "9" * 18), None]
    rows = [("t", 0, i, dt.datetime(2026, 3, 2), None if v is None else v.encode()) for i, v in enumerate(lines)]
    records = spark.createDataFrame(rows + rows[:2], "topic string, partition int, offset long, timestamp timestamp, value binary")
    got = {r.offset: r for r in applications.log_table(records).collect()}
    assert {i for i, r in got.items() if r.readable} == {0, 9} and len(got) == 11
    assert (got[0].msg, got[0].host) == ("a\nb", None) and (got[9].thread, got[9].service, got[9].msg) == ("", "", " m\nn")


def test_replay_from_a_time_gives_the_same_documents(spark, sf001):
    stored = {tuple(r) for r in delivery.ingest_logs_to_index(spark, sf001).collect()}
    replayed = {tuple(r) for r in delivery.reingest_from_time(spark, sf001).collect()}
    assert replayed < stored
    assert {tuple(r) for r in delivery.reingest_from_time(spark, sf001, start="1970-01-01T00:00:00Z").collect()} == stored
    records = read_table(spark, sf001, "topic_records").where("topic = 'prod-app-json'").collect()
    since = dt.datetime(2026, 3, 5, 13, 20)
    starts = {}
    for r in records:
        if r.timestamp >= since:
            starts[r.partition] = min(r.offset, starts.get(r.partition, r.offset))
    want = {f"{r.topic}-{r.partition}-{r.offset}" for r in records
            if r.value is not None and r.offset >= starts.get(r.partition, float("inf"))}
    assert {r[2] for r in replayed} == want


def test_error_reports_parse_each_line_once(spark, sf001):
    for job in (applications.error_signatures, applications.error_burst_alerts):
        plan = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.lower().count("parsejson") + plan.lower().count("parse_json") == 1


def test_lines_of_one_level_are_chosen_before_the_shuffle(spark):
    body = '{"ts":1,"level":"ERROR","service":"s","thread":"t","logger":"l","msg":"m"}'  # made up, as are the lines from it
    lines = [body, body.replace('"ERROR', r'"\u0045RROR'), body.replace("ERROR", "INFO"), body.replace("ERROR", "INFO").replace('"m"', '"ERROR"'),
             "2026-02-28 08:00:00,001 ERROR [t] l - [s] m", "2026-02-28 08:00:00,001 INFO [t] l - [s] ERROR", "ERROR", "", None]
    rows = [("t", 0, i, dt.datetime(2026, 3, 2), None if v is None else v.encode()) for i, v in enumerate(lines)]
    records = spark.createDataFrame(rows + rows[:2], "topic string, partition int, offset long, timestamp timestamp, value binary")
    table = applications.log_table(records, level="ERROR")
    assert sorted(r.offset for r in table.collect()) == [0, 1, 4]
    shuffled = table._jdf.queryExecution().optimizedPlan().toString().split("Aggregate")[1]
    assert "Contains(" in shuffled


def test_json_lines_may_begin_with_any_json_white_space(spark):
    from pyspark.sql import functions as F

    from logtide.functions.log_lines import json_line, json_log_fields

    body = '{"ts":1,"level":"INFO","service":"s","thread":"t","logger":"l","msg":"m"}'  # made up
    lines = spark.createDataFrame([(space + body + space,) for space in ("", " ", "\t", "\n", "\r", " \r\n\t")] + [("\x0b" + body,)], "line string")
    assert [r[0] for r in lines.select(json_log_fields(json_line(F.col("line"))).isNotNull()).collect()] == [True] * 6 + [False]


def test_incidents_equal_a_plain_count(spark, sf001):
    sf001 = sf001.replace("sf0.01", "sf0.1")  # the smaller tables hold no alert
    alerts = [r for r in applications.error_burst_alerts(spark, sf001).collect() if r.is_alert]
    errors = applications._errors(spark, sf001).select("event_time", "service", applications._signature().alias("signature")).collect()
    ten, runs = dt.timedelta(minutes=10), []
    for start in sorted({a.window_start for a in alerts}):
        if runs and runs[-1][1] == start:
            runs[-1][1] = start + ten
        else:
            runs.append([start, start + ten])
    expected = []
    for start, end in runs:
        services = {a.service for a in alerts if start <= a.window_start < end}
        own = [e for e in errors if e.service in services and start <= e.event_time < end]
        service, signature = (min(Counter(e[i] for e in own).items(), key=lambda x: (-x[1], x[0])) for i in (1, 2))
        expected.append((start, end, len(services), len(own), min(e[0] for e in own), service[0], *signature))
    got = applications.incident_report(spark, sf001).orderBy("started_at").collect()
    assert [tuple(r) for r in got] == expected and expected


def test_incidents_read_the_log_once(spark, sf001, monkeypatch):
    read, table = [], applications.structured_log_table
    monkeypatch.setattr(applications, "structured_log_table", lambda *args: read.append(args) or table(*args))
    applications.incident_report(spark, sf001)
    assert len(read) == 1


def test_latency_quantiles_are_durations_near_their_rank(spark, sf001):
    true = {}
    for r in applications.structured_log_table(spark, sf001).where("readable").collect():
        first = r.msg.split("\n")[0]
        day = (r.event_time.replace(tzinfo=dt.timezone.utc) + dt.timedelta(hours=8)).strftime("%Y-%m-%d")
        for text in re.findall(r"(?<![0-9.])([0-9]+)ms(?![^\W_])", first):
            true.setdefault((r.service, re.sub("[0-9]+", "#", first), day), []).append(int(text))
    got = {(r.service, r.operation, r.day): r for r in applications.operation_latency(spark, sf001).collect()}
    assert set(got) == set(true) and true
    for key, values in true.items():
        values.sort()
        row = got[key]
        assert (row.durations, row.max_ms) == (len(values), values[-1])
        for q, value in ((0.5, row.p50_ms), (0.95, row.p95_ms), (0.99, row.p99_ms)):
            exact, slack = math.ceil(q * len(values)), max(1, len(values) / 100)
            assert any(abs(i - exact) <= slack for i, v in enumerate(values, 1) if v == value)

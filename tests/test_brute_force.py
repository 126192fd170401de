"""Jobs whose results involve replacement decoding, sketches or running sums,
checked against plain Python over the same tables."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter, defaultdict

import pytest

from logtide.plans import cells, delivery, records, ticks, topic_ticks
from tests import brute
from tests.compare import spark_rows

POSITION = ("topic", "partition", "offset")


@pytest.fixture(scope="module", params=["sf001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def _topic(root, topic="prod-app-json", distinct=False):
    rs = [r for r in brute.rows(root, "topic_records") if r["topic"] == topic]
    return brute.distinct_by(rs, POSITION) if distinct else rs


def test_relay_keeps_every_row(spark, root):
    want = Counter((r["topic"], r["partition"], r["offset"], brute.decode(r["value"]))
                   for r in _topic(root) if r["value"] is not None)
    assert Counter(spark_rows(delivery.relay_logs_to_text(spark, root))) == want


def test_relay_drops_info_case_sensitively(spark, root):
    want = Counter((r["topic"], r["partition"], r["offset"], brute.decode(r["value"]))
                   for r in _topic(root) if r["value"] is not None and "INFO" not in brute.decode(r["value"]))
    assert Counter(spark_rows(delivery.relay_without_info_lines(spark, root))) == want


def test_relational_rows_keep_duplicates(spark, root):
    want = Counter((brute.decode(r["value"]),) for r in _topic(root) if r["value"] is not None)
    assert Counter(spark_rows(delivery.logs_to_relational_rows(spark, root))) == want


def test_word_count(spark, root):
    want = Counter()
    for r in _topic(root, distinct=True):
        if r["value"] is not None:
            want.update(w for w in brute.decode(r["value"]).split(" ") if w)
    got = dict(spark_rows(records.log_word_count(spark, root)))
    assert got == dict(want)


def test_sequence_file_pairs_and_cells(spark, root):
    lines = [r for r in _topic(root, distinct=True) if r["value"] is not None]
    want = Counter((r["topic"], r["partition"], r["offset"], 1, brute.decode(r["value"])) for r in lines)
    assert Counter(spark_rows(delivery.archive_sequence_files(spark, root))) == want
    cells_want = Counter((f"{brute.epoch_ms(r['timestamp'])}-{r['partition']}-{r['offset']}", "cf", "data",
                          brute.decode(r["value"]).encode("utf-8")) for r in lines)
    assert Counter(spark_rows(delivery.logs_to_cells(spark, root))) == cells_want


def test_millis_key_cells_keep_last_write(spark, root):
    last = {}
    count = Counter()
    for r in _topic(root, distinct=True):
        if r["value"] is None:
            continue
        key = str(brute.epoch_ms(r["timestamp"]))
        count[key] += 1
        order = (r["timestamp"], r["partition"], r["offset"])
        if key not in last or order > last[key][0]:
            last[key] = (order, brute.decode(r["value"]))
    want = Counter((k, "cf", "data", v.encode("utf-8"), count[k], count[k] - 1) for k, (_, v) in last.items())
    assert Counter(spark_rows(delivery.logs_to_cells_millis_key(spark, root))) == want


def test_index_documents(spark, root):
    topics = {t["topic"]: t for t in brute.rows(root, "topics")}
    got = spark_rows(delivery.ingest_logs_to_index(spark, root))
    want = {}
    for r in _topic(root, distinct=True):
        if r["value"] is not None:
            doc_id = f"{r['topic']}-{r['partition']}-{r['offset']}"
            want[doc_id] = (topics["prod-app-json"]["index_name"], topics["prod-app-json"]["doc_type"],
                            brute.decode(r["value"]))
    assert len(got) == len(want)
    for index_name, doc_type, doc_id, data, source in got:
        assert want[doc_id] == (index_name, doc_type, data)
        assert json.loads(source) == {"data": data}


def test_archive_parts_follow_running_bytes(spark, root):
    max_bytes = 4096
    got = {(r[0], r[1], r[2]): r[4:] for r in spark_rows(
        delivery.archive_parts(delivery.topic_lines(spark.read.parquet(f"{root}/topic_records.parquet")
                                                    .where("topic = 'prod-app-json'")), max_bytes=max_bytes))}
    groups = defaultdict(list)
    for r in _topic(root, distinct=True):
        if r["value"] is None:
            continue
        local = brute.local(r["timestamp"], "Asia/Shanghai")
        groups[(local.strftime("%Y-%m-%d"), local.hour)].append(r)
    want = {}
    for (day, hour), items in groups.items():
        written = 0
        for r in sorted(items, key=lambda x: (x["timestamp"], x["partition"], x["offset"])):
            line = brute.decode(r["value"])
            want[(r["topic"], r["partition"], r["offset"])] = (day, hour, written // max_bytes, line)
            written += len(line.encode("utf-8")) + 1
    assert got == want
    assert max(p for (_, _, p, _) in want.values()) > 0


def test_error_lines_per_key_minute(spark, root):
    want = Counter()
    errors = Counter()
    for r in brute.distinct_by(brute.rows(root, "topic_records"), POSITION):
        if r["topic"] not in ("prod-app-json", "prod-app-text") or r["value"] is None:
            continue
        minute = r["timestamp"].replace(second=0, microsecond=0, tzinfo=None)
        k = (r["topic"], brute.decode(r["key"]), minute)
        want[k] += 1
        errors[k] += "ERROR" in brute.decode(r["value"])
    got = {(t, s, m): (n, e) for t, s, m, n, e in spark_rows(records.error_lines_per_key_minute(spark, root))}
    assert got == {k: (n, errors[k]) for k, n in want.items()}


def test_cells_current_view(spark, root):
    versions = defaultdict(set)
    for c in brute.rows(root, "row_cells"):
        versions[(c["row_key"], c["family"], c["qualifier"])].add((c["cell_ts"], bytes(c["value"])))
    want = {}
    for k, vs in versions.items():
        ts, value = max(vs)
        want[k] = (ts.replace(tzinfo=None), value, brute.decode(value), len(vs))
    got = {tuple(r[:3]): tuple(r[3:]) for r in spark_rows(cells.cells_current_view(spark, root))}
    assert got == want


def _topic_ticks(root):
    out = []
    for r in _topic(root, "prod-ticks", distinct=True):
        line = brute.decode(r["value"])
        out.append((r["partition"], r["offset"], line, *brute.parse_tick(line)))
    return out


def test_parse_topic_ticks(spark, root):
    want = Counter((p, o, line, key, ms, reason) for p, o, line, key, raw, ms, reason in _topic_ticks(root))
    assert Counter(spark_rows(topic_ticks.parse_topic_ticks(spark, root))) == want


def test_topic_tick_backfill_and_partition_watermarks(spark, root):
    sums = Counter()
    highest = {}
    for p, o, line, key, raw, ms, reason in _topic_ticks(root):
        if reason is None:
            for size in (60, 20):
                start = ms // (size * 1000) * size * 1000
                sums[(size, key, start, start + size * 1000)] += ms
            highest[p] = max(highest.get(p, ms), ms)
    got = {tuple(r[:4]): r[4] for r in spark_rows(topic_ticks.backfill_topic_tick_window_sums(spark, root))}
    assert got == dict(sums)
    overall = min(highest.values())
    want = {(p, m, m, overall, m - overall) for p, m in highest.items()}
    assert set(spark_rows(topic_ticks.partition_watermarks(spark, root))) == want


def test_distinct_lines_per_day_within_two_percent(spark, root):
    exact = defaultdict(set)
    count = Counter()
    for r in brute.distinct_by(brute.rows(root, "topic_records"), POSITION):
        if r["value"] is None:
            continue
        k = (r["topic"], brute.local(r["timestamp"], "Asia/Shanghai").strftime("%Y-%m-%d"))
        exact[k].add(bytes(r["value"]))
        count[k] += 1
    got = {(t, d): (n, e) for t, d, n, e in spark_rows(records.distinct_log_lines_per_day(spark, root))}
    assert set(got) == set(exact)
    for k, (n, est) in got.items():
        assert n == count[k]
        assert abs(est - len(exact[k])) <= 0.02 * len(exact[k])


def test_delay_quantiles_are_within_rank_tolerance(spark, root):
    delays = defaultdict(list)
    for r in brute.distinct_by(brute.rows(root, "tick_lines"), ("path", "line_no")):
        key, raw, ms, reason = brute.parse_tick(r["line"])
        if reason is None:
            hour = r["modified"].replace(minute=0, second=0, microsecond=0, tzinfo=None)
            delays[hour].append(brute.epoch_ms(r["modified"]) - ms)
    got = spark_rows(ticks.watermark_delay_quantiles(spark, root))
    assert {g[0] for g in got} == set(delays)
    for hour, lines, *qs in got:
        values = sorted(delays[hour])
        assert lines == len(values)
        tolerance = max(1, math.floor(0.01 * lines))
        for q, v in zip((0.5, 0.95, 0.99), qs):
            exact_rank = math.ceil(q * lines)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= tolerance


def test_topic_tick_window_sums_hold_back_for_the_slowest_partition(spark, root):
    partitions = next(t["partitions"] for t in brute.rows(root, "topics") if t["topic"] == "prod-ticks")
    highest = {}
    sums, lines, late = Counter(), Counter(), 0
    for r in sorted(_topic(root, "prod-ticks", distinct=True), key=lambda r: (r["timestamp"], r["partition"], r["offset"])):
        key, raw, ms, reason = brute.parse_tick(brute.decode(r["value"]))
        watermark = min(max(highest.get(p, 0), 0) for p in range(partitions))
        if reason is None:
            start = ms // 60000 * 60000
            if start + 60000 - 1 <= watermark:
                late += 1
            else:
                sums[(key, start, start + 60000)] += ms
                lines[(key, start, start + 60000)] += 1
            highest[r["partition"]] = max(highest.get(r["partition"], ms), ms)
    got = {tuple(r[:3]): (r[3], r[4]) for r in spark_rows(topic_ticks.topic_tick_window_sums(spark, root))}
    assert got == {k: (v, lines[k]) for k, v in sums.items()}
    assert late > 0


def _partitions(root):
    by_partition = defaultdict(dict)
    for r in brute.rows(root, "topic_records"):
        slot = by_partition[(r["topic"], r["partition"])].setdefault(r["offset"], [0, r["timestamp"]])
        slot[0] += 1
    return by_partition


def test_offset_gaps(spark, root):
    want = set()
    for (topic, partition), offsets in _partitions(root).items():
        ordered = sorted(offsets)
        for a, b in zip(ordered, ordered[1:]):
            if b - a > 1:
                want.add((topic, partition, a + 1, b - 1, b - a - 1))
    assert set(spark_rows(records.offset_gaps(spark, root))) == want


def test_replayed_runs(spark, root):
    want = set()
    for (topic, partition), offsets in _partitions(root).items():
        run = []
        for offset in sorted(offsets) + [None]:
            if offset is not None and offsets[offset][0] > 1:
                run.append(offset)
                continue
            if run:
                times = [offsets[o][1].replace(tzinfo=None) for o in run]
                want.add((topic, partition, run[0], run[-1], len(run), sum(offsets[o][0] - 1 for o in run),
                          min(times), max(times)))
                run = []
    got = set(spark_rows(records.replayed_runs(spark, root)))
    assert got == want and len(want) > 0


def _app_ms(line: str | None):
    """The time an application wrote in a log line, in epoch ms, or None."""
    import re
    from zoneinfo import ZoneInfo

    try:
        obj = json.loads(line)
    except (ValueError, TypeError):
        obj = None
    if isinstance(obj, dict):
        ts = obj.get("ts")
        if isinstance(ts, bool):
            return None
        if isinstance(ts, int):
            return ts
        if isinstance(ts, str) and re.fullmatch(r"[+-]?[0-9]+", ts.strip(), flags=re.ASCII):
            return int(ts)
        return None
    m = re.match(r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2}),(\d{3})", line or "", flags=re.ASCII)
    if not m:
        return None
    y, mo, d, h, mi, s, ms = map(int, m.groups())
    local = dt.datetime(y, mo, d, h, mi, s, ms * 1000, tzinfo=ZoneInfo("Asia/Shanghai"))
    return brute.epoch_ms(local.astimezone(dt.timezone.utc))


def test_log_event_delay_quantiles(spark, root):
    groups = defaultdict(lambda: [0, 0, []])
    for r in brute.distinct_by(brute.rows(root, "topic_records"), POSITION):
        if r["topic"] not in ("prod-app-json", "prod-app-text") or r["value"] is None:
            continue
        hour = r["timestamp"].replace(minute=0, second=0, microsecond=0, tzinfo=None)
        g = groups[(r["topic"], brute.decode(r["key"]), hour)]
        g[0] += 1
        app = _app_ms(brute.decode(r["value"]))
        if app is None:
            g[1] += 1
        else:
            g[2].append(brute.epoch_ms(r["timestamp"]) - app)
    got = spark_rows(records.log_event_delay_quantiles(spark, root))
    assert {tuple(g[:3]) for g in got} == set(groups)
    for topic, service, hour, lines, unparsed, *qs in got:
        n, bad, delays = groups[(topic, service, hour)]
        assert (lines, unparsed) == (n, bad)
        values = sorted(delays)
        if not values:
            assert qs == [None, None, None]
            continue
        tolerance = max(1, math.floor(0.01 * len(values)))
        for q, v in zip((0.5, 0.95, 0.99), qs):
            exact_rank = math.ceil(q * len(values))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= tolerance

"""Laws the window jobs promise, checked on generated landed lines."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import defaultdict
from pathlib import Path

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from logtide.plans import ticks

KEYS = st.sampled_from(["1", "01", "1111", "01111", "a", "", " 5", "kéy"])
VALUES = st.one_of(st.integers(min_value=-30_000, max_value=400_000).map(str),
                   st.sampled_from(["+5", "007", "x", "", "5.0", "99999999999999999999", "1\r"]))
LINE = st.one_of(st.tuples(KEYS, VALUES).map(lambda kv: f"{kv[0]},{kv[1]}"), st.sampled_from(["", "a", "1,2,3"]))


def _write(spark, files: list[list[str]], shuffle_seed: int) -> str:
    root = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    t0 = dt.datetime(2026, 3, 2)
    rows = [(f"/in/c{i % 2}/f{i}.txt", n + 1, t0 + dt.timedelta(minutes=i), line)
            for i, lines in enumerate(files) for n, line in enumerate(lines)]
    rows += rows[: len(rows) // 4]  # part of the files delivered twice
    df = spark.createDataFrame(rows, "path string, line_no long, modified timestamp, line string")
    df.repartition(3 + shuffle_seed % 5).write.parquet(str(root / "tick_lines.parquet"))
    return str(root)


FILES = st.lists(st.lists(LINE, min_size=1, max_size=30), min_size=1, max_size=6)
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(files=FILES)
def test_twenty_second_totals_add_up_to_the_minute(spark, files):
    rows = ticks.backfill_window_sums(spark, _write(spark, files, 0)).collect()
    minute, parts = {}, defaultdict(int)
    for r in rows:
        if r.size_s == 60:
            minute[(r.key, r.window_start_ms)] = r.total
        else:
            parts[(r.key, r.window_start_ms - r.window_start_ms % 60000)] += r.total
    assert minute == dict(parts)


@SETTINGS
@given(files=FILES)
def test_main_rows_are_side_rows(spark, files):
    rows = ticks.backfill_window_totals(spark, _write(spark, files, 1)).collect()
    side = {(r.key, r.window_start_ms) for r in rows if r.channel == "side"}
    main = {(r.key, r.window_start_ms) for r in rows if r.channel == "main"}
    assert main <= side
    assert all(r.key_int != 1111 for r in rows if r.channel == "main")


@SETTINGS
@given(files=FILES, seeds=st.tuples(st.integers(0, 100), st.integers(0, 100)))
def test_results_do_not_depend_on_row_order(spark, files, seeds):
    a, b = (_write(spark, files, s) for s in seeds)
    for job in (ticks.lateness_audit, ticks.tick_window_concat, ticks.collector_quality_report):
        assert sorted(map(tuple, job(spark, a).collect())) == sorted(map(tuple, job(spark, b).collect()))

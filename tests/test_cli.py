"""The command line: listing, running a batch job and draining a stream."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from logtide.__main__ import jobs, main


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    listed = {line.split(":", 1)[0] for line in capsys.readouterr().out.splitlines()}
    assert listed == set(jobs()) and "tick_window_sums" in listed


def test_run_writes_once(spark, sf001):
    out = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp")) / "quarantine"
    assert main(["run", "quarantine_bad_tick_lines", sf001, str(out)]) == 0
    assert spark.read.parquet(str(out)).count() == 21
    with pytest.raises(Exception):
        main(["run", "quarantine_bad_tick_lines", sf001, str(out)])


def test_stream_relay_drains_stored_records(spark, sf001):
    work = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    src = work / "src"
    spark.read.parquet(f"{sf001}/topic_records.parquet").write.parquet(str(src))
    assert main(["stream", "relay", "--topic", "prod-app-json", "--records", str(src), "--output",
                 str(work / "out"), "--checkpoint", str(work / "chk"), "--needle", "INFO", "--available-now"]) == 0
    assert spark.read.text(str(work / "out")).where("value LIKE '%INFO%'").count() == 0


def test_stream_tick_windows_and_store_open_ones(spark, sf001):
    from logtide.plans import ticks
    from logtide.sources.landed import landed_lines

    work = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    landed = work / "landed"
    landed.mkdir()
    # Made-up landed files, oldest first.
    for i, body in enumerate(["1,1000\n1,9000\n2,31000\n", "1,5000\n1,60000\n", "x\n1,70000\n"]):
        (landed / f"f{i}.txt").write_text(body)
        os.utime(landed / f"f{i}.txt", (1_800_000_000 + i, 1_800_000_000 + i))
    out, chk = str(work / "out"), str(work / "chk")
    assert main(["stream", "tick-windows", "--input", str(landed), "--output", out, "--checkpoint", chk,
                 "--available-now", "--open-windows", str(work / "open")]) == 0
    got = sorted(map(tuple, spark.read.parquet(out, str(work / "open")).collect()))
    tables = work / "tables"
    landed_lines(spark, str(landed)).write.parquet(str(tables / "tick_lines.parquet"))
    assert got == sorted(map(tuple, ticks.tick_window_sums(spark, str(tables)).collect()))
    assert (60, "1", 0, 60000, 15000) in got  # 1,5000 arrived after 31000 but its minute was still open

"""Plain-Python restatements of job results, row by row, for checking Spark jobs."""

from __future__ import annotations

import datetime as dt
import re
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq

MIN_MS, MAX_MS = -62_135_596_800_000, 253_402_300_799_999


def rows(root: str, table: str) -> list[dict]:
    return pq.read_table(Path(root) / f"{table}.parquet").to_pylist()


def decode(b: bytes | None) -> str | None:
    return None if b is None else bytes(b).decode("utf-8", errors="replace")


def distinct_by(items: list[dict], keys: tuple[str, ...]) -> list[dict]:
    seen = {}
    for r in items:
        seen.setdefault(tuple(r[k] for k in keys), r)
    return list(seen.values())


def parse_tick(line: str | None):
    """(key, raw, ms, reason) for one tick line."""
    if line is None:
        return None, None, None, "null_line"
    fields = line.split(",")
    if len(fields) < 2:
        return None, None, None, "missing_field"
    raw = fields[1]
    if not re.fullmatch(r"[+-]?[0-9]+", raw, flags=re.ASCII) or not -(2**63) <= int(raw) < 2**63:
        return None, None, None, "bad_value"
    value = int(raw)
    if not MIN_MS <= value <= MAX_MS:
        return None, None, None, "out_of_time_range"
    return fields[0], raw, value, None


def epoch_ms(ts: dt.datetime) -> int:
    delta = ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400_000_000 + delta.seconds * 1_000_000 + delta.microseconds) // 1000


def local(ts: dt.datetime, tz: str) -> dt.datetime:
    return ts.astimezone(ZoneInfo(tz))

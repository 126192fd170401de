"""Compare a Spark query's rows with expected-result SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ["topic_records", "tick_lines", "index_docs", "row_cells", "offset_commits", "topics"]


def _norm(v):
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, bool):
        return v
    return v


def duck_rows(root: str, sql: str, columns: list[str]) -> list[tuple]:
    """Rows of the SQL over views of the tables; its columns must be ``columns``, in order."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(root) / f"{name}.parquet"
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    assert [d[0] for d in rel.description] == list(columns)
    return [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same_rows(df, root: str, sql: str) -> None:
    got = Counter(spark_rows(df))
    want = Counter(duck_rows(root, sql, df.columns))
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected; "
        f"missing e.g. {list(missing)[:3]}; unexpected e.g. {list(extra)[:3]}")

"""Plain table and text writers (quarantine tables, deduplicated tables, results).

Writers never replace existing data: a target that already exists is an
error (``errorifexists``) unless the caller asks to ``append`` or to
``ignore`` the write.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


MODES = ("errorifexists", "append", "ignore")


def _checked(mode: str) -> str:
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}; existing data is never replaced")
    return mode


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: Sequence[str] = (),
                fmt: str = "parquet") -> None:
    """Write a DataFrame as a table; partition columns become folders."""
    writer = df.write.mode(_checked(mode)).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_text_lines(df: DataFrame, path: str, line: str | Column = "line", mode: str = "errorifexists") -> None:
    """Write one text line per row."""
    column = F.col(line) if isinstance(line, str) else line
    df.select(column.alias("value")).write.mode(_checked(mode)).text(path)

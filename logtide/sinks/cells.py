"""A wide-column store as a table of cell versions (row_key, family, qualifier, value).

With a wide-column connector on the classpath, pass its format and options
and the cells are put through it.  Without one, cells are kept in a
``VersionedTable``; a put that would store a value the cell already holds is
skipped, so rerunning a job leaves the stored cells unchanged.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.sinks.versions import VersionedTable

CELL = ("row_key", "family", "qualifier")


#: Key ranges that a table of spread cells is split into.
RANGES = 5


def key_range(time_key: Column | str, ranges: int = RANGES) -> Column:
    """The key range that takes a cell: a hash of its time key, so writes of any moment go to all ranges alike."""
    return F.pmod(F.xxhash64(time_key), F.lit(ranges)).cast("int")


def spread_key(time_key: Column | str, ranges: int = RANGES) -> Column:
    """Row key ``<range>-<time key>``; a range's number has as many digits as the greatest, so ranges stand in order."""
    key = F.col(time_key) if isinstance(time_key, str) else time_key
    return F.concat(F.lpad(key_range(key, ranges).cast("string"), len(str(ranges - 1)), "0"), F.lit("-"), key)


def read_time_span(spark: SparkSession, table: str, start_ms: int, end_ms: int, ranges: int = RANGES) -> DataFrame:
    """Cells with spread keys written from ``start_ms`` to before ``end_ms``, in time order, with their ``time_key``.

    Each key range is asked for one span of keys, and files outside all of them are skipped.  Times have 13 digits.
    """
    digits = len(str(ranges - 1))
    spans = [F.col("row_key").between(f"{i:0{digits}d}-{start_ms:013d}", f"{i:0{digits}d}-{end_ms:013d}") for i in range(ranges)]
    time_key = F.substring("row_key", digits + 2, 1 << 30).alias("time_key")
    parts = F.split("time_key", "-")
    return (read_current_cells(spark, table).where(reduce(or_, spans)).select(time_key, *CELL, "value")
            .orderBy(*(F.get(parts, i).cast("long") for i in range(3))))


def cell_table(root: str) -> VersionedTable:
    """The table that holds the cells: merge it, or list the folders that may be removed."""
    return VersionedTable(root, "row_key string, family string, qualifier string, value binary", CELL, "row_key")


def read_current_cells(spark: SparkSession, table: str) -> DataFrame:
    """The value a reader sees per cell: the most recently written version."""
    return cell_table(table).read(spark)


def upsert_cells(cells: DataFrame, table: str, fmt: str | None = None, options: dict | None = None) -> int:
    """Put cells (row_key, family, qualifier, value); returns how many were new or changed."""
    if fmt:
        cells.write.format(fmt).options(**(options or {})).mode("append").save()
        return -1
    stored = cell_table(table)
    written = stored.put(cells.select(*CELL, "value"))
    stored.merge_recent(cells.sparkSession)
    return written

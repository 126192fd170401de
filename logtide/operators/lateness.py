"""Repeatable lateness: the watermark each line meets, and whether its window
had already closed.

The watermark before a line is ``max(0, greatest event time among earlier
valid lines) - delay``, earlier meaning earlier in arrival order, as if the
source emitted a watermark after every line.  A line is late for window size
``s`` when ``window_end - 1 <= watermark``; a line behind the watermark whose
window is still open is not late.  This is the most a zero-delay periodic
watermark could ever drop, so it is an upper bound that does not depend on
timer timing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.functions.time import window_start
from logtide.operators.ordered import ordered_prefix


def with_watermark_before(rows: DataFrame, order_by: Sequence[str], ms: str = "ms", *,
                          group_by: Sequence[str] = (), delay_ms: int = 0,
                          blocks: int | None = None) -> DataFrame:
    """Add ``watermark_ms``: the watermark in force when each row arrives.

    Rows with a null ``ms`` do not move the watermark.  With ``group_by`` each
    group (such as a topic partition) keeps its own watermark.
    """
    scanned = ordered_prefix(rows, order_by, ms, "_max_before", group_by=group_by, how="max", blocks=blocks)
    watermark = F.greatest(F.coalesce(F.col("_max_before"), F.lit(0)), F.lit(0)) - F.lit(int(delay_ms))
    return scanned.withColumn("watermark_ms", watermark.cast("long")).drop("_max_before")


def window_end(ms: str | Column, size_ms: int | Column) -> Column:
    """End of the tumbling window holding ``ms``."""
    size = size_ms if isinstance(size_ms, Column) else F.lit(int(size_ms)).cast("long")
    return window_start(ms, size) + size


def is_late(ms: str | Column, size_ms: int | Column, watermark: str | Column = "watermark_ms") -> Column:
    """True when the row's window closed before it arrived."""
    wm = F.col(watermark) if isinstance(watermark, str) else watermark
    return (window_end(ms, size_ms) - 1) <= wm

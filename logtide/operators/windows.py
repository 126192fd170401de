"""Keyed tumbling event-time windows over (key, ms) rows.

Windows are epoch-aligned and half-open: a line at ``ms`` falls in
``[floor(ms / size) * size, + size)``.  The measure summed is the event time
itself, as in the tick jobs.  All aggregates are built-ins with map-side
partial aggregation, so a hot key is combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.functions.time import window_start


def checked_total(ms: str = "ms") -> tuple[Column, Column]:
    """Aggregates for an exact 64-bit sum that fails rather than wraps."""
    return F.try_sum(F.col(ms)).alias("_total"), F.count(F.col(ms)).alias("_n")


def _raise_on_overflow() -> Column:
    return (F.when(F.col("_total").isNull() & (F.col("_n") > 0),
                   F.raise_error(F.lit("window total exceeds 64 bits")).cast("long"))
            .otherwise(F.col("_total")))


def tag_sizes(rows: DataFrame, sizes_s: Sequence[int]) -> DataFrame:
    """Repeat each row once per window size, as column ``size_s``."""
    return rows.withColumn("size_s", F.explode(F.array(*[F.lit(int(s)) for s in sizes_s])))


def window_sums(rows: DataFrame, sizes_s: Sequence[int] | None, key: str = "key", ms: str = "ms",
                overflow: str = "error") -> DataFrame:
    """Per size, key and window: the sum of ``ms``.

    Returns size_s, key, window_start_ms, window_end_ms, total.  All sizes are
    computed in one pass: each row is tagged with every size before the
    partial aggregation.  With ``sizes_s=None`` the rows already carry
    ``size_s`` (for example after dropping rows late for that size).  A total
    beyond 64 bits fails the job (``overflow="error"``), or is kept exactly
    as DECIMAL(38,0) (``overflow="decimal"``); it never wraps.
    """
    if overflow not in ("error", "decimal"):
        raise ValueError("overflow must be 'error' or 'decimal'")
    if sizes_s is not None:
        rows = tag_sizes(rows, sizes_s)
    tagged = rows.select(F.col(key).alias("key"), F.col(ms).alias("ms"), "size_s")
    size_ms = F.col("size_s").cast("long") * 1000
    grouped = tagged.groupBy("size_s", "key", window_start("ms", size_ms).alias("window_start_ms"))
    if overflow == "decimal":
        aggregated = grouped.agg(F.sum(F.col("ms").cast("decimal(38,0)")).alias("_total"))
        total = F.col("_total")
    else:
        aggregated = grouped.agg(*checked_total())
        total = _raise_on_overflow()
    return aggregated.select(F.col("size_s").cast("int"), "key", "window_start_ms",
                             (F.col("window_start_ms") + F.col("size_s").cast("long") * 1000).alias("window_end_ms"),
                             total.alias("total"))


def window_concat(rows: DataFrame, size_s: int, order: Sequence[str], key: str = "key",
                  ms: str = "ms", raw: str = "raw", seed: str = "Start:", sep: str = " - ",
                  copies: bool = False) -> DataFrame:
    """Per key and window: ``seed`` then ``sep`` + raw value for each row in ``order``.

    The fold is order-dependent, so values are sorted inside the group and
    the result does not depend on partitioning.  It is built in two levels:
    rows sharing every order column but the last (for landed lines, one
    file) are folded first, then those partial strings are joined in order.
    A hot key's window is thus split across many small groups, and the last
    step sorts one entry per file rather than one per line.

    With ``copies``, rows may repeat, and those equal in ``order``, key, window and
    value count once.  The first fold removes them, which spares a shuffle for it.
    """
    size_ms = int(size_s) * 1000
    order = list(order)
    outer, inner = order[:-1], order[-1]
    start = window_start(ms, size_ms).alias("window_start_ms")
    collect = F.collect_set if copies else F.collect_list
    # An empty first entry puts a separator before every value without a new string for each.
    pieces = F.array_sort(collect(F.struct(F.col(inner).alias("_o"), F.col(raw).alias("_raw"))))
    partial = (rows
               .groupBy(F.col(key).alias("key"), start, *[F.col(c) for c in outer])
               .agg(F.array_join(F.concat(F.array(F.lit("")), pieces["_raw"]), sep).alias("_part")))
    joined = F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in outer], F.col("_part"))))
    return (partial
            .groupBy("key", "window_start_ms")
            .agg(F.array_join(F.transform(joined, lambda p: p["_part"]), "").alias("_body"))
            .select("key", "window_start_ms", (F.col("window_start_ms") + size_ms).alias("window_end_ms"),
                    F.concat(F.lit(seed), F.col("_body")).alias("result")))


def window_totals_with_side_output(rows: DataFrame, size_s: int, excluded_key: int = 1111,
                                   key: str = "key", key_int: str = "key_int", ms: str = "ms") -> DataFrame:
    """Per key and window, a side row for every total and a main row unless the
    key read as an integer is ``excluded_key``.

    Grouping is on the key string, so "01111" and "1111" are separate windows
    and both are excluded from the main output.  Returns channel, key,
    key_int, window_start_ms, window_end_ms, total, payload.
    """
    size_ms = int(size_s) * 1000
    totals = (rows
              .groupBy(F.col(key).alias("key"), window_start(ms, size_ms).alias("window_start_ms"))
              .agg(F.any_value(F.col(key_int)).alias("key_int"), *checked_total(ms))
              .select("key", "key_int", "window_start_ms",
                      (F.col("window_start_ms") + size_ms).alias("window_end_ms"),
                      _raise_on_overflow().alias("total")))
    return route_outputs(totals, excluded_key)


def exclude_keys(totals: DataFrame, keys: Sequence[int] = (1111,), key_int: str = "key_int") -> DataFrame:
    """Drop totals whose key, read as an integer, is one of ``keys`` ("01111" counts as 1111)."""
    return totals.where(F.col(key_int).isNull() | ~F.col(key_int).isin(list(keys)))


def route_outputs(totals: DataFrame, excluded_key: int = 1111) -> DataFrame:
    """Fan window totals out to a ``side`` channel (all) and a ``main`` channel.

    The side channel carries every total as ``sideout-<total>``; the main
    channel carries the total unless the integer key is ``excluded_key``.
    It is one table with a ``channel`` column, so both outputs come from a
    single pass and can be written to separate targets by filtering.
    """
    total_text = F.col("total").cast("string")
    side = F.struct(F.lit("side").alias("channel"), F.concat(F.lit("sideout-"), total_text).alias("payload"))
    main = F.when(F.col("key_int").isNull() | (F.col("key_int") != excluded_key),
                  F.struct(F.lit("main").alias("channel"), total_text.alias("payload")))
    return (totals
            .select("*", F.explode(F.array(main, side)).alias("_out"))
            .where(F.col("_out").isNotNull())
            .select(F.col("_out.channel").alias("channel"), "key", F.col("key_int").cast("int"),
                    "window_start_ms", "window_end_ms", "total", F.col("_out.payload").alias("payload")))

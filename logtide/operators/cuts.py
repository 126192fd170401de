"""Cut ordered rows into parts greedily: each part runs until it is full or too old.

Where a part ends depends on where it began, so the cuts form a chain that a plain loop
would follow row by row.  Here every row first finds its own next cut, as if a part began
there: the first later row that comes ``max_size`` or ``max_span`` after it.  The chain from the first
row is then followed by pointer doubling: links that lead over 1, 2, 4, ... cuts at once reach all
parts of all groups in a logarithmic number of joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtide.operators.ordered import block_count, ordered_prefix
from logtide.session import materialize


def _next_cuts(rows: DataFrame, group: str, limits: dict[str, int], blocks: int) -> DataFrame:
    """``group, _n, _next``: for each row the first row at which any measure has grown by its limit."""
    def side(asks: bool) -> DataFrame:
        # Seen from the greatest value down, the last row before a question is the first one at or above it.
        measures = [F.struct(F.lit(i).alias("_measure"), (-(F.col(c) + (limit if asks else 0))).alias("_down"), F.lit(asks).alias("_asks"),
                             F.lit(None).cast("long").alias("_hit") if asks else (-F.col("_n")).alias("_hit"))
                    for i, (c, limit) in enumerate(limits.items())]
        return rows.select(group, "_n", F.inline(F.array(*measures)))

    found = ordered_prefix(side(False).union(side(True)), ["_down", "_asks", "_n"], "_hit", "_found",
                           group_by=[group, "_measure"], blocks=2 * len(limits) * blocks)
    return found.where("_asks and _found is not null").groupBy(group, "_n").agg(F.min(-F.col("_found")).alias("_next"))


def _chain(links: DataFrame, group: str, reached: DataFrame) -> DataFrame:
    """All rows ``group, _n`` that the links lead to from those reached already, these included."""
    while True:
        new = materialize(reached.join(links, [group, "_n"]).select(group, F.col("_next").alias("_n")))
        if new.isEmpty():
            return reached
        reached = materialize(reached.union(new))
        onward = links.select(group, F.col("_n").alias("_next"), F.col("_next").alias("_after"))
        links = materialize(links.join(onward, [group, "_next"]).select(group, "_n", F.col("_after").alias("_next")))


def greedy_parts(rows: DataFrame, group: str, order_by: Sequence[str], *, size: str, at: str, max_size: int,
                 max_span: int) -> DataFrame:
    """Add ``part`` (from 0 in each group) and ``part_start`` (the ``at`` of its first row).

    A row opens the next part when the current one already holds at least ``max_size``, or when its ``at``
    is ``max_span`` or more after that of the part's first row.  ``size`` (above 0) and ``at`` are whole numbers, ``at``
    does not fall within a group, and ``order_by``, which is unique in it, begins with it.
    """
    if max_size < 1 or max_span < 1:
        raise ValueError("a part must be able to hold a row")
    blocks = block_count(rows)
    numbered = materialize(ordered_prefix(rows.withColumn("_one", F.lit(1)), order_by, ["_one", size], ["_n", "_before"],
                                          group_by=[group], how="sum", blocks=blocks).drop("_one"))
    links = materialize(_next_cuts(numbered, group, {"_before": max_size, at: max_span}, blocks))
    starts = _chain(links, group, numbered.where("_n = 0").select(group, "_n"))
    part = F.row_number().over(Window.partitionBy(group).orderBy("_n")) - 1
    opened = numbered.join(starts.select(group, "_n", part.alias("_opens")), [group, "_n"], "left").withColumn(
        "_starts", F.when(F.col("_opens").isNotNull(), F.col(at)))
    placed = ordered_prefix(opened, ["_n"], ["_opens", "_starts"], ["_open", "_start"], group_by=[group], blocks=blocks)
    return placed.select(*rows.columns, F.coalesce("_opens", "_open").cast("int").alias("part"),
                         F.coalesce("_starts", "_start").alias("part_start"))

"""Prefix scans over a total order: the running max or sum of the rows *before*
each row, optionally restarting per group.

Event-time watermarks ("the greatest event time seen before this line") and
byte offsets inside an archive ("bytes written before this record") are both
prefix scans.  A global ``Window.orderBy`` would move every row into one task,
and a window per group would do the same for a hot group, so the scan runs in
three steps that keep every task bounded:

1. Range-partition on (group, order) into ``blocks`` contiguous, evenly sized
   ranges (Spark samples the keys, so skewed groups or bursts are split),
   sort within each range, and pin the result (``materialize``) so both later
   passes see identical blocks.
2. Aggregate each (block, group) to one value and take the exclusive prefix
   over blocks.  Blocks are contiguous, so only the group that a block begins
   with can have earlier rows elsewhere: at most one seed per block is broadcast.
3. Scan each block in order with a vectorized numpy function over Arrow
   batches (``mapInArrow``), seeded by that prefix.  Batches stream through,
   no block is held whole in Python, and columns the scan does not read pass
   through as Arrow buffers without becoming Python objects.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtide.session import materialize

BLOCK = "_scan_block"
INT64_MIN = np.iinfo(np.int64).min

# Target input bytes per block when the block count is sized from the plan's estimate.
BLOCK_BYTES = 128 * 1024 * 1024
MAX_BLOCKS = 500_000
UNKNOWN_BYTES = 1 << 60


def block_count(df: DataFrame, target_bytes: int = BLOCK_BYTES) -> int:
    """Blocks for a scan: the optimizer's size estimate over ``target_bytes``.

    The estimate comes from file sizes and is an upper bound after filters
    and aggregates, so blocks err on the small side.  At least the cluster's
    default parallelism, so every core gets a block, and never more than
    ``MAX_BLOCKS``, which bounds the broadcast seeds: one per block.  Rows whose size
    Spark does not know, such as those from local data, get the session's shuffle width.
    The estimate multiplies over joins, so jobs that scan several times count once, at the start.
    """
    floor = max(1, int(df.sparkSession.sparkContext.defaultParallelism))
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    if size >= UNKNOWN_BYTES:
        return max(floor, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return max(floor, min(MAX_BLOCKS, -(-size // target_bytes)))


def _seed(i: int) -> str:
    return f"_scan_seed{i}"


def _filled(i: int) -> str:
    return f"_scan_value{i}"


def _present(i: int) -> str:
    return f"_scan_present{i}"


def _segments(batch: pa.RecordBatch, keys: list[str]) -> np.ndarray:
    """Segment number per row: a new segment starts wherever any key changes."""
    n = batch.num_rows
    starts = np.zeros(n, dtype=bool)
    starts[0] = True
    for k in keys:
        col = batch.column(k)
        a, b = col.slice(1), col.slice(0, n - 1)
        changed = pc.fill_null(pc.not_equal(a, b), True)
        both_null = pc.and_(pc.is_null(a), pc.is_null(b))
        starts[1:] |= pc.and_not(changed, both_null).to_numpy(zero_copy_only=False)
    return np.cumsum(starts) - 1


def _row_key(batch: pa.RecordBatch, keys: list[str], row: int) -> tuple:
    return tuple(batch.column(k)[row].as_py() for k in keys)


def _scan_column(seg, vals, present, seed_vals, seed_missing, carry, continues, how):
    """Exclusive segmented scan of one column; returns (result array, carry after the batch)."""
    starts = np.ones(len(seg), dtype=bool)
    starts[1:] = seg[1:] != seg[:-1]
    if how == "max":
        vals = np.where(present, vals, INT64_MIN)
        seed_vals = np.where(seed_missing, INT64_MIN, seed_vals)
        inclusive = pd.Series(vals).groupby(seg).cummax().to_numpy()
        exclusive = np.empty_like(inclusive)
        exclusive[1:] = inclusive[:-1]
        exclusive[starts] = INT64_MIN
    else:
        vals = np.where(present, vals, 0)
        seed_vals = np.where(seed_missing, 0, seed_vals)
        inclusive = pd.Series(vals).groupby(seg).cumsum().to_numpy()
        exclusive = inclusive - vals
    base = seed_vals.copy()
    if continues:
        base[seg == seg[0]] = carry
    if how == "max":
        result = np.maximum(base, exclusive)
        last_total = max(int(base[-1]), int(inclusive[-1]))
        return pa.array(result, mask=result == INT64_MIN, type=pa.int64()), last_total
    result = base + exclusive
    return pa.array(result, type=pa.int64()), int(base[-1]) + int(inclusive[-1])


def _scan_function(keys: list[str], how: str, outs: list[str], drop: list[str]):
    """Build the per-partition scan for mapInArrow over rows sorted by key.

    Only the key, seed and value columns are read into numpy; every other
    column passes through as the Arrow buffers it arrived in.
    """

    def scan(batches):
        prev_key = None
        carries = [None] * len(outs)
        for batch in batches:
            kept = batch.select([name for name in batch.schema.names if name not in drop])
            if batch.num_rows == 0:
                for out in outs:
                    kept = kept.append_column(out, pa.array([], type=pa.int64()))
                yield kept
                continue
            seg = _segments(batch, keys)
            continues = prev_key is not None and _row_key(batch, keys, 0) == prev_key
            for i, out in enumerate(outs):
                seeds = batch.column(_seed(i))
                column, carries[i] = _scan_column(
                    seg, batch.column(_filled(i)).to_numpy(zero_copy_only=False),
                    batch.column(_present(i)).to_numpy(zero_copy_only=False),
                    pc.fill_null(seeds, 0).to_numpy(zero_copy_only=False),
                    seeds.is_null().to_numpy(zero_copy_only=False), carries[i], continues, how)
                kept = kept.append_column(out, column)
            prev_key = _row_key(batch, keys, batch.num_rows - 1)
            yield kept

    return scan


def ordered_prefix(
    df: DataFrame,
    order_by: Sequence[str],
    value: str | Sequence[str],
    out: str | Sequence[str],
    *,
    group_by: Sequence[str] = (),
    how: str = "max",
    blocks: int | None = None,
) -> DataFrame:
    """Add ``out``: the max (or sum) of ``value`` over earlier rows of the same group.

    Rows are ordered by ``order_by`` within each ``group_by`` group, and the
    order must be unique within a group.  Null values are skipped.  For
    ``how="max"`` the result is null when no earlier row has a value; for
    ``how="sum"`` it is 0.  Values must be integral columns.  ``blocks``
    defaults to one per ~128 MB of estimated input.  Several value
    columns (with as many output names) are scanned in the same pass.
    Remove repeated rows before the scan: the range partitioning cannot split
    rows with equal keys.
    """
    if how not in ("max", "sum"):
        raise ValueError(f"how must be 'max' or 'sum', not {how!r}")
    values = [value] if isinstance(value, str) else list(value)
    outs = [out] if isinstance(out, str) else list(out)
    if len(values) != len(outs):
        raise ValueError("give one output name per value column")
    spark = df.sparkSession
    n = blocks or block_count(df)
    group_by, order_by = list(group_by), list(order_by)
    keys = group_by + order_by

    ranged = df.repartitionByRange(n, *keys)
    for i, v in enumerate(values):
        ranged = (ranged.withColumn(_present(i), F.col(v).isNotNull())
                  .withColumn(_filled(i), F.coalesce(F.col(v).cast("long"), F.lit(0).cast("long"))))
    ranged = ranged.sortWithinPartitions(*keys).withColumn(BLOCK, F.spark_partition_id())
    ranged = materialize(ranged)

    agg = F.max if how == "max" else F.sum
    per_block = ranged.groupBy(BLOCK, *group_by).agg(
        *[agg(F.col(v).cast("long")).alias(f"_v{i}") for i, v in enumerate(values)])
    frame = Window.partitionBy(*group_by) if group_by else Window
    earlier = frame.orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    seeds = per_block.select(BLOCK, *group_by, *[agg(f"_v{i}").over(earlier).alias(_seed(i))
                                                 for i in range(len(values))])

    # Groups that start in a block have no earlier value, so at most one seed per block remains.
    seeds = materialize(seeds.where(F.coalesce(*[_seed(i) for i in range(len(values))]).isNotNull()))
    joined = ranged.join(F.broadcast(seeds), [BLOCK, *group_by], "left").sortWithinPartitions(*keys)

    drop = [name for i in range(len(values)) for name in (_seed(i), _filled(i), _present(i))]
    fields = [f for f in joined.schema.fields if f.name not in drop]
    schema = T.StructType(fields + [T.StructField(o, T.LongType(), True) for o in outs])
    scanned = joined.mapInArrow(_scan_function([BLOCK, *group_by], how, outs, drop), schema)
    return scanned.drop(BLOCK)

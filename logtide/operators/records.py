"""Topic-record hygiene: one row per record position."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POSITION = ["topic", "partition", "offset"]


def distinct_records(records: DataFrame) -> DataFrame:
    """Keep one row per (topic, partition, offset).

    Replayed runs repeat positions with identical rows, so equal rows are one
    record.  Planned as a hash aggregate with a map-side partial step, so replays
    are dropped before the shuffle; grouping by position alone would carry keys and
    values as aggregates, which needs a sort on both sides of it.
    """
    return records.distinct()


def records_with_replays(records: DataFrame) -> DataFrame:
    """One row per position carrying its columns and ``replays`` (copies - 1)."""
    others = [c for c in records.columns if c not in POSITION]
    return (records.groupBy(*POSITION)
            .agg(*[F.any_value(c).alias(c) for c in others], (F.count(F.lit(1)) - 1).alias("replays")))

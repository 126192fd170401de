"""Tick lines carried by a message topic (``key,millis`` values on prod-ticks).

Within a topic partition the offset gives the arrival order; across partitions
there is none, so each partition keeps its own watermark and the job-level
watermark is their minimum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtide.functions.text import decode_utf8
from logtide.functions.ticks import parse_tick_line
from logtide.functions.time import epoch_ms
from logtide.functions.time import window_start
from logtide.operators.lateness import is_late, window_end, with_watermark_before
from logtide.operators.ordered import block_count, ordered_prefix
from logtide.operators.records import POSITION, distinct_records
from logtide.operators.windows import window_sums
from logtide.session import materialize
from logtide.sources.tables import read_table


def parsed_topic_ticks(records: DataFrame, topic: str = "prod-ticks") -> DataFrame:
    """One row per record of ``topic``: partition, offset, line, key, event_ms, reason."""
    slim = records.where(F.col("topic") == topic).select(*POSITION, "value")
    decoded = distinct_records(slim).select("partition", "offset", decode_utf8("value").alias("line"))
    p = parse_tick_line("line")
    return decoded.select("partition", "offset", "line", p["key"].alias("key"),
                          p["ms"].alias("event_ms"), p["reason"].alias("reason"))


def parse_topic_ticks(spark: SparkSession, root: str, topic: str = "prod-ticks") -> DataFrame:
    """Decode and parse the ticks topic, with a reason for each failing line."""
    return parsed_topic_ticks(read_table(spark, root, "topic_records"), topic)


def backfill_topic_tick_window_sums(spark: SparkSession, root: str, topic: str = "prod-ticks") -> DataFrame:
    """Per-key 60 s and 20 s window sums over every valid line of the ticks topic."""
    valid = parse_topic_ticks(spark, root, topic).where(F.col("reason").isNull())
    return window_sums(valid, [60, 20], key="key", ms="event_ms")


def partition_watermarks(spark: SparkSession, root: str, topic: str = "prod-ticks",
                         delay_ms: int = 0) -> DataFrame:
    """Per partition: greatest valid event time, its watermark, the overall
    (minimum) watermark and the partition's lead over it."""
    valid = parse_topic_ticks(spark, root, topic).where(F.col("reason").isNull())
    per_partition = (valid.groupBy("partition").agg(F.max("event_ms").alias("max_event_ms"))
                     .withColumn("watermark_ms", F.col("max_event_ms") - F.lit(int(delay_ms))))
    # One row per topic partition, so this window runs over a catalogue-sized table.
    overall = F.min("watermark_ms").over(Window.partitionBy(F.lit(1)))
    return (per_partition.withColumn("overall_ms", overall)
            .withColumn("lead_ms", F.col("watermark_ms") - F.col("overall_ms"))
            .select("partition", "max_event_ms", "watermark_ms", "overall_ms", "lead_ms"))


def topic_lateness_audit(spark: SparkSession, root: str, size_s: int = 60, delay_ms: int = 0) -> DataFrame:
    """Flag records whose timestamp falls behind their partition's watermark, in offset order."""
    size_ms = int(size_s) * 1000
    slim = read_table(spark, root, "topic_records").select(*POSITION, epoch_ms("timestamp").alias("ts_ms"))
    audited = with_watermark_before(distinct_records(slim), ["offset"], "ts_ms", group_by=["topic", "partition"],
                                    delay_ms=delay_ms)
    return audited.select("topic", "partition", "offset", "ts_ms", window_end("ts_ms", size_ms).alias("window_end_ms"),
                          "watermark_ms", is_late("ts_ms", size_ms).alias("is_late"))



def topic_partition_count(spark: SparkSession, root: str, topic: str) -> int:
    """Partitions of a topic, from the topic catalogue (a fixed-size table)."""
    row = read_table(spark, root, "topics").where(F.col("topic") == topic).select("partitions").first()
    if row is None:
        raise ValueError(f"topic {topic!r} is not in the catalogue")
    return int(row.partitions)


def merged_watermark_audit(records: DataFrame, partitions: int, topic: str = "prod-ticks",
                           size_s: int = 60, delay_ms: int = 0) -> DataFrame:
    """Each distinct valid tick record beside the watermark merged over partitions.

    Records are consumed in broker time order (timestamp, partition, offset).
    Partition ``p`` has watermark ``W_p`` = the greatest valid event time among
    its records consumed earlier (0 when none); the job's watermark is the
    minimum over all ``partitions`` partitions minus ``delay_ms``, so an idle
    or lagging partition holds it back.

    ``W_p`` is a step function that only rises.  At any record, ``W_p`` is therefore what
    the next step of ``p`` rises from, and later steps rise from more.  So the
    minimum over partitions is the minimum over all later steps, whatever their
    partition: one scan from the last record to the first, however many partitions there are.
    """
    slim = distinct_records(records.where(F.col("topic") == topic).select(*POSITION, "timestamp", "value"))
    p = parse_tick_line(decode_utf8("value"))
    blocks = block_count(slim)
    valid = materialize(slim.select("timestamp", "partition", "offset", p["key"].alias("key"), p["ms"].alias("event_ms"))
                        .where(F.col("event_ms").isNotNull()))
    # After its last step a partition stays where it is; one without records stays at 0.
    last = valid.groupBy("partition").agg(F.max("event_ms").alias("ms")).agg(F.count("*").alias("n"), F.min("ms").alias("ms")).first()
    end = max(last.ms, 0) if last.n >= partitions and last.ms is not None else 0

    own = ordered_prefix(valid, ["timestamp", "offset"], "event_ms", "_before", group_by=["partition"], blocks=blocks)
    before = F.greatest(F.coalesce("_before", F.lit(0)), F.lit(0))
    steps = own.select("*", F.when(F.col("event_ms") > before, -before).alias("_step"), (-F.unix_micros("timestamp")).alias("_back"),
                       (-F.col("partition")).alias("_back_partition"), (-F.col("offset")).alias("_back_offset"))
    scanned = ordered_prefix(steps, ["_back", "_back_partition", "_back_offset"], "_step", "_later", blocks=blocks)
    merged = -F.greatest("_step", "_later", F.lit(-end)) - int(delay_ms)
    return (scanned.select("partition", "offset", "timestamp", "key", "event_ms", merged.cast("long").alias("watermark_ms"))
            .withColumn("is_late", is_late("event_ms", int(size_s) * 1000)))


def topic_tick_window_sums(spark: SparkSession, root: str, topic: str = "prod-ticks", size_s: int = 60,
                           delay_ms: int = 0) -> DataFrame:
    """Per-key 60 s window sums of ticks-topic lines that the merged partition watermark keeps.

    Returns key, window_start_ms, window_end_ms, total and lines (on-time lines
    in the window).
    """
    size_ms = int(size_s) * 1000
    records = read_table(spark, root, "topic_records")
    audit = merged_watermark_audit(records, topic_partition_count(spark, root, topic), topic, size_s, delay_ms)
    on_time = audit.where(~F.col("is_late"))
    return (on_time.groupBy("key", window_start("event_ms", size_ms).alias("window_start_ms"))
            .agg(F.try_sum("event_ms").alias("_total"), F.count(F.lit(1)).alias("lines"))
            .select("key", "window_start_ms", (F.col("window_start_ms") + size_ms).alias("window_end_ms"),
                    F.when(F.col("_total").isNull(), F.raise_error(F.lit("window total exceeds 64 bits")).cast("long"))
                    .otherwise(F.col("_total")).alias("total"), "lines"))

# Expected results as DuckDB SQL (, over a view named topic_records) stating the audit above.
TOPIC_LATENESS_AUDIT_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", epoch_us("timestamp") // 1000 AS ts_ms FROM topic_records),
w AS (
    SELECT *, greatest(coalesce(max(ts_ms) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0), 0)
              AS watermark_ms
    FROM d
)
SELECT topic, "partition", "offset", ts_ms, ts_ms - (((ts_ms % 60000) + 60000) % 60000) + 60000 AS window_end_ms,
       watermark_ms, ts_ms - (((ts_ms % 60000) + 60000) % 60000) + 60000 - 1 <= watermark_ms AS is_late
FROM w"""

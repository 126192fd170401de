"""Streaming keyed window sums over the ticks topic, with a watermark merged
over topic partitions.

Each topic partition is read as its own input (Kafka ``assign``) and gets its
own event-time watermark.  The inputs are unioned before the windowed
aggregation, and Spark keeps the minimum of the input watermarks as the
query's watermark, so a lagging partition holds back window closing and late
data is judged against the slowest partition, as per-partition watermarks
merged by minimum do.  Replayed records count once in their window.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logtide.functions.text import decode_utf8
from logtide.functions.ticks import parse_tick_line
from logtide.sources.topics import topic_stream


def start_topic_tick_window_sums(spark: SparkSession, topic: str, partitions: int, output: str, checkpoint: str, *,
                                 size_s: int = 60, delay_ms: int = 0, trigger_seconds: int = 5,
                                 available_now: bool = False, **source) -> StreamingQuery:
    """Stream per-key ``size_s`` window sums of valid tick lines to Parquet at ``output``.

    Rows are (key, window_start_ms, window_end_ms, total, lines), appended
    once each window closes under the merged watermark.  A line behind the watermark
    counts until its window is emitted, at the end of the micro-batch after the one that
    moved the watermark past it.  ``source`` goes to ``sources.topics.topic_stream``.
    """
    inputs = []
    for p in range(int(partitions)):
        records = topic_stream(spark, topic, partition=p, **source)
        parsed = parse_tick_line(decode_utf8("value"))
        ticks = (records.select("partition", "offset", parsed["key"].alias("key"), parsed["ms"].alias("ms"))
                 .where(F.col("ms").isNotNull())
                 .withColumn("event_time", F.timestamp_millis("ms"))
                 .withWatermark("event_time", f"{int(delay_ms)} milliseconds"))
        inputs.append(ticks)
    merged = reduce(lambda a, b: a.unionByName(b), inputs)
    size = f"{int(size_s)} seconds"
    # Replays go first, within their window: a record is late only once its window has closed.
    records = (merged.groupBy("key", "partition", "offset", F.window("event_time", size).alias("once"))
               .agg(F.any_value("ms").alias("ms")))
    sums = (records.groupBy("key", F.window(F.window_time("once"), size).alias("w"))
            .agg(F.sum("ms").alias("total"), F.count(F.lit(1)).alias("lines"))
            .select("key", F.unix_millis("w.start").alias("window_start_ms"),
                    F.unix_millis("w.end").alias("window_end_ms"), "total", "lines"))
    writer = (sums.writeStream.outputMode("append").format("parquet").option("path", output)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=f"{int(trigger_seconds)} seconds")
    return writer.start()

"""Message-topic records as a stream.

The record schema is the one Spark's Kafka source delivers, so every job can
run against a live topic or against stored records of the same shape.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

#: The offset that stands for the earliest record of a partition.
EARLIEST = -2


def topic_stream(spark: SparkSession, topic: str, *, brokers: str | None = None,
                 records_folder: str | None = None, partition: int | None = None,
                 starting_offsets: str | dict[int, int] = "earliest", min_partitions: int | None = None,
                 max_files_per_trigger: int | None = None, options: dict | None = None) -> DataFrame:
    """Stream the records of one topic, or of one ``partition`` of it.

    With ``brokers`` this subscribes to the topic through the Kafka source
    (its connector must be on the classpath).  With ``records_folder`` it
    streams stored records of the same schema from Parquet files, one file
    set per trigger, which replays a topic deterministically.  A stream fails
    where the broker has deleted records it has not read yet; pass the reader
    option ``failOnDataLoss`` as ``"false"`` in ``options`` to skip them.
    ``options`` also takes consumer settings, such as ``kafka.security.protocol``.

    ``starting_offsets`` counts only for a new checkpoint.  A dict names the first offset
    to read in every partition of the topic (see ``resume_positions``).
    """
    first = starting_offsets if isinstance(starting_offsets, dict) else None
    if brokers:
        if first is not None:
            starting_offsets = json.dumps({topic: {str(p): o for p, o in first.items() if partition in (None, p)}})
        reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", brokers)
        reader = (reader.option("subscribe", topic) if partition is None
                  else reader.option("assign", json.dumps({topic: [partition]})))
        reader = reader.option("startingOffsets", starting_offsets)
        if min_partitions:
            reader = reader.option("minPartitions", str(min_partitions))
        for key, value in (options or {}).items():
            reader = reader.option(key, value)
        return reader.load()
    if not records_folder:
        raise ValueError("give brokers for a live topic or records_folder for stored records")
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    records = reader.parquet(records_folder).where(F.col("topic") == topic)
    if partition is not None:
        records = records.where(F.col("partition") == partition)
    if first:
        starts = F.create_map(*[F.lit(x).cast("long") for pair in first.items() for x in pair])
        records = records.where(F.col("offset") >= F.coalesce(
            F.try_element_at(starts, F.col("partition").cast("long")), F.lit(EARLIEST)))
    return records


def resume_positions(resume: DataFrame, group_id: str, topic: str) -> dict[int, int]:
    """``starting_offsets`` for a consumer group, from the rows of ``plans.consumers.resume_offsets``.

    There is one row for each partition of the topic; a partition without any record starts at its earliest.
    """
    rows = resume.where((F.col("group_id") == group_id) & (F.col("topic") == topic)).select("partition", "resume_offset")
    return {r.partition: EARLIEST if r.resume_offset is None else r.resume_offset for r in rows.collect()}

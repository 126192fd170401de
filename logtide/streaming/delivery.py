"""Streaming delivery of topic lines to a search index, text folders, a daily
archive, a wide-column store and a relational table.

Every entry point takes the topic, the target and a checkpoint location.  Its
further keywords describe the source and go to ``sources.topics.topic_stream``:
``brokers`` for a live topic or ``records_folder`` of stored records, consumer
``options``, ``starting_offsets`` and so on.
File sinks are exactly-once through their own commit log.  ``foreachBatch``
sinks are at-least-once, so the index and cell writers are idempotent
upserts; relational appends may repeat a batch after a crash, like a plain
INSERT consumer.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logtide.functions.time import local_day
from logtide.operators.records import POSITION, distinct_records
from logtide.plans.delivery import ROLL_BYTES, archive_places, archive_places_by_age, drop_containing, index_documents, line_cells, topic_lines
from logtide.plans.word_trends import hourly_word_summaries
from logtide.session import materialize
from logtide.sinks.archive import append_archive
from logtide.sinks.bulk import send_documents
from logtide.sinks.cells import spread_key, upsert_cells
from logtide.sinks.index import upsert_documents
from logtide.sinks.jdbc import append_rows
from logtide.sinks.versions import VersionedTable
from logtide.sources.topics import topic_stream


def _start(writer, checkpoint: str, available_now: bool, trigger_seconds: int) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{int(trigger_seconds)} seconds")
    return writer.start()


def catalogue_target(spark: SparkSession, topics_table: str, topic: str) -> tuple[str, str]:
    """Index name and type for a topic from the topic catalogue (one row, read once at start)."""
    row = (spark.read.parquet(topics_table).where(F.col("topic") == topic)
           .select("index_name", "doc_type").first())
    if row is None or row.index_name is None:
        raise ValueError(f"topic {topic!r} has no index in the catalogue")
    return row.index_name, row.doc_type


def start_ingest_to_index(spark: SparkSession, topic: str, index_root: str, checkpoint: str, *,
                          index_name: str | None = None, doc_type: str | None = None,
                          topics_table: str | None = None, index_format: str | None = None,
                          index_options: dict | None = None, trigger_seconds: int = 5,
                          available_now: bool = False, **source) -> StreamingQuery:
    """Stream a topic from its earliest offset into a search index, one document per record.

    Null values are counted (observed metric ``null_values`` in each progress
    report) and skipped.  Document ids come from the record position, and the
    writer upserts by id, so replays and restarts never duplicate a document.
    Progress is checkpointed every ``trigger_seconds``.
    """
    if index_name is None or doc_type is None:
        if topics_table is None:
            raise ValueError("give index_name and doc_type, or topics_table to look them up")
        found = catalogue_target(spark, topics_table, topic)
        index_name, doc_type = index_name or found[0], doc_type or found[1]
    records = topic_stream(spark, topic, **source)
    observed = records.observe("ingest", F.count(F.lit(1)).alias("records"),
                               F.count_if(F.col("value").isNull()).alias("null_values"))
    docs = index_documents(topic_lines(observed), index_name, doc_type)

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert_documents(batch, index_root, index_format, index_options)

    return _start(docs.writeStream.foreachBatch(write), checkpoint, available_now, trigger_seconds)


def start_bulk_index(spark: SparkSession, topic: str, connect: Callable, refused: str, checkpoint: str, *,
                     index_name: str, doc_type: str, requests: dict | None = None, trigger_seconds: int = 5,
                     available_now: bool = False, **source) -> StreamingQuery:
    """Stream a topic into a search engine in bulk requests, and keep refused documents with their reason.

    ``connect`` and the limits in ``requests`` go to ``sinks.bulk.send_documents``.  Refused documents are kept by id in a
    table under ``refused`` (see ``refused_documents``).  A batch that is repeated after a stop
    sends its documents again under the same ids, so nothing is lost or doubled.
    """
    documents = index_documents(topic_lines(topic_stream(spark, topic, **source)), index_name, doc_type)

    def write(batch: DataFrame, batch_id: int) -> None:
        sent = materialize(send_documents(batch, connect, **(requests or {})))
        refused_documents(refused).put(sent.where("status = 'refused'").drop("status"))

    return _start(documents.writeStream.foreachBatch(write), checkpoint, available_now, trigger_seconds)


def refused_documents(root: str) -> VersionedTable:
    """The table of documents that an engine refused."""
    return VersionedTable(root, "index_name string, doc_type string, doc_id string, data string, reason string",
                          ("index_name", "doc_type", "doc_id"), "doc_id")


def start_word_summaries(spark: SparkSession, topic: str, summaries: str, checkpoint: str, *, tz: str = "Asia/Shanghai",
                         trigger_seconds: int = 60, available_now: bool = False, **source) -> StreamingQuery:
    """Keep one small summary of a topic's words for each hour and batch (see ``plans.word_trends``).

    Read them with ``word_summaries(summaries).read(spark)`` for ``frequent_words``.  Lines are read once;
    a record delivered again in a later batch counts again.
    """
    lines = topic_lines(topic_stream(spark, topic, **source))

    def write(batch: DataFrame, batch_id: int) -> None:
        found = materialize(hourly_word_summaries(distinct_records(batch), tz))
        word_summaries(summaries).put(found.select("day", "hour", F.lit(f"{topic}-{batch_id}").alias("batch"), "summary"))

    return _start(lines.writeStream.foreachBatch(write), checkpoint, available_now, trigger_seconds)


def word_summaries(root: str) -> VersionedTable:
    """The table of hourly word summaries."""
    sketch = "struct<sketch: binary, maxItemsTracked: int, itemDataType: string, itemDataTypeDDL: string>"
    return VersionedTable(root, f"day string, hour int, batch string, summary {sketch}", ("day", "hour", "batch"), "batch")


def start_relay(spark: SparkSession, topic: str, output: str, checkpoint: str, *, needle: str | None = None,
                trigger_seconds: int = 5,
                available_now: bool = False, **source) -> StreamingQuery:
    """Relay every line of a topic to text files, optionally dropping lines containing ``needle``."""
    lines = topic_lines(topic_stream(spark, topic, **source))
    if needle is not None:
        lines = drop_containing(lines, needle)
    writer = lines.select(F.col("line").alias("value")).writeStream.format("text").option("path", output)
    return _start(writer, checkpoint, available_now, trigger_seconds)


def start_archive(spark: SparkSession, topic: str, staging: str, checkpoint: str, *, tz: str = "Asia/Shanghai",
                  trigger_seconds: int = 60,
                  available_now: bool = False, **source) -> StreamingQuery:
    """Land a topic's lines in day folders (zone ``tz``) of a staging table, exactly once.

    Run ``compact_archive`` over the staging table to roll the archive into
    one text file per day, hour and part.
    """
    lines = topic_lines(topic_stream(spark, topic, **source))
    staged = lines.select(*POSITION, "timestamp", "line", local_day("timestamp", tz).alias("day"))
    writer = staged.writeStream.format("parquet").option("path", staging).partitionBy("day")
    return _start(writer, checkpoint, available_now, trigger_seconds)


def compact_archive(spark: SparkSession, staging: str, root: str, tz: str = "Asia/Shanghai",
                    max_bytes: int = ROLL_BYTES, days: list[str] | None = None) -> None:
    """Roll staged lines into ``root/day=/hour=/part=`` text files, each record once.

    Lines that arrive after their hour was archived become further parts of it.  With
    ``days``, only those staged day folders are read (partition pruning).  Run one
    compaction of an archive at a time.
    """
    staged = spark.read.parquet(staging)
    if days is not None:
        staged = staged.where(F.col("day").cast("string").isin([str(d) for d in days]))
    lines = staged.select(*POSITION, "timestamp", "line")
    append_archive(lines, root, lambda new: archive_places(new, tz, max_bytes), local_day("timestamp", tz))


def archive_topic(spark: SparkSession, topic: str, root: str, checkpoint: str, *, tz: str = "Asia/Shanghai",
                  max_bytes: int = ROLL_BYTES, max_age_s: int | None = None, **source) -> None:
    """Archive what a topic has received since the last run, in files of ``max_bytes`` for each day and hour in ``tz``.

    With ``max_age_s``, files are kept by day alone and close by size or that long after their first record.
    A run reads the new records and the position lists of the days that they touch.  A stopped run
    neither loses nor repeats any.
    """
    def append(batch: DataFrame, batch_id: int) -> None:
        if max_age_s is None:
            append_archive(batch, root, lambda new: archive_places(new, tz, max_bytes), local_day("timestamp", tz))
        else:
            append_archive(batch, root, lambda new: archive_places_by_age(new, tz, max_bytes, max_age_s),
                           local_day("timestamp", tz), ("day", "part"))

    lines = topic_lines(topic_stream(spark, topic, **source))
    _start(lines.writeStream.foreachBatch(append), checkpoint, True, 0).awaitTermination()


def start_cells(spark: SparkSession, topic: str, table: str, checkpoint: str, *, family: str = "cf",
                qualifier: str = "data", ranges: int | None = None, cells_format: str | None = None, cells_options: dict | None = None, trigger_seconds: int = 5,
                available_now: bool = False, **source) -> StreamingQuery:
    """Put each line as a cell keyed ``<ms>-<partition>-<offset>``; reruns leave cells unchanged.

    With ``ranges``, keys spread over that many key ranges (see ``sinks.cells.read_time_span``), so that no range takes all writes.
    """
    lines = topic_lines(topic_stream(spark, topic, **source))
    cells = line_cells(lines, family, qualifier)
    if ranges is not None:
        cells = cells.withColumn("row_key", spread_key("row_key", ranges))

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert_cells(batch, table, cells_format, cells_options)

    return _start(cells.writeStream.foreachBatch(write), checkpoint, available_now, trigger_seconds)


def start_relational_rows(spark: SparkSession, topic: str, url: str, table: str, checkpoint: str, *,
                          user: str | None = None, password: str | None = None, column: str = "name",
                          trigger_seconds: int = 5, available_now: bool = False,
                          column_type: str | None = None, **source) -> StreamingQuery:
    """Append each line as one row of a single-column relational table, values bound."""
    lines = topic_lines(topic_stream(spark, topic, **source))
    rows = lines.select(F.col("line").alias(column))

    def write(batch: DataFrame, batch_id: int) -> None:
        append_rows(batch, url, table, user, password, column=column, column_type=column_type)

    return _start(rows.writeStream.foreachBatch(write), checkpoint, available_now, trigger_seconds)

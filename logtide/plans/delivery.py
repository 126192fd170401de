"""Moving log lines from a topic to their targets: text relays, daily
archives, sequence files, wide-column cells, relational rows and a search index.

Each target has a DataFrame -> DataFrame transform used by both the batch job
registered here and the streaming job in ``logtide.streaming``, so the rows a
stream writes are exactly the rows the batch job returns.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.functions.documents import wrap_document
from logtide.functions.text import decode_utf8
from logtide.functions.time import epoch_ms, local_day, local_hour
from logtide.operators.cuts import greedy_parts
from logtide.operators.ordered import ordered_prefix
from logtide.operators.records import POSITION, distinct_records
from logtide.sinks.bulk import MAX_BYTES, MAX_DOCUMENTS, RehearsalEngine, send_documents
from logtide.sinks.cells import RANGES, key_range, spread_key
from logtide.sources.tables import read_table

DEFAULT_TOPIC = "prod-app-json"
ROLL_BYTES = 1 << 30
ROLL_AGE_S = 3600


def topic_lines(records: DataFrame, topic: str | None = None) -> DataFrame:
    """Records with a value as (topic, partition, offset, timestamp, line); replays kept.

    ``line`` is the value decoded as UTF-8 with ill-formed bytes replaced; it is
    otherwise untouched (newlines, case and white space stay).
    """
    if topic is not None:
        records = records.where(F.col("topic") == topic)
    return (records.where(F.col("value").isNotNull())
            .select(*POSITION, "timestamp", decode_utf8("value").alias("line")))


def drop_containing(lines: DataFrame, needle: str = "INFO", column: str = "line") -> DataFrame:
    """Drop rows whose line contains ``needle`` anywhere, case-sensitively."""
    return lines.where(~F.col(column).contains(needle))


def index_documents(lines: DataFrame, index_name: str | F.Column, doc_type: str | F.Column) -> DataFrame:
    """Shape lines as one-field documents whose id is the record position.

    The id ``topic-partition-offset`` makes a replayed record overwrite its
    earlier copy instead of adding a document.
    """
    idx = index_name if isinstance(index_name, F.Column) else F.lit(index_name)
    typ = doc_type if isinstance(doc_type, F.Column) else F.lit(doc_type)
    return lines.select(idx.alias("index_name"), typ.alias("doc_type"),
                        F.concat_ws("-", "topic", F.col("partition").cast("string"),
                                    F.col("offset").cast("string")).alias("doc_id"),
                        F.col("line").alias("data"), wrap_document("line").alias("source"))


def line_cells(lines: DataFrame, family: str = "cf", qualifier: str = "data") -> DataFrame:
    """Cells keyed ``<ms>-<partition>-<offset>``, so lines in one millisecond keep separate rows."""
    row_key = F.concat_ws("-", epoch_ms("timestamp").cast("string"), F.col("partition").cast("string"),
                          F.col("offset").cast("string"))
    return lines.select(row_key.alias("row_key"), F.lit(family).alias("family"), F.lit(qualifier).alias("qualifier"),
                        F.encode("line", "UTF-8").alias("value"))


def pair_with_one(lines: DataFrame, line: str = "line") -> DataFrame:
    """Pair each whole line (never split into words) with the integer 1, as ``k``."""
    return lines.select(*[c for c in lines.columns if c != line], F.lit(1).alias("k"), F.col(line))


def relay_logs_to_text(spark: SparkSession, root: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Every record's line, replays included, as a relay writes it."""
    return topic_lines(read_table(spark, root, "topic_records"), topic).drop("timestamp")


def relay_without_info_lines(spark: SparkSession, root: str, topic: str = DEFAULT_TOPIC,
                             needle: str = "INFO") -> DataFrame:
    """The relay without lines containing ``needle`` (INFORMATION goes too; info stays)."""
    return drop_containing(relay_logs_to_text(spark, root, topic), needle)


def archive_places(lines: DataFrame, tz: str = "Asia/Shanghai", max_bytes: int = ROLL_BYTES,
                   blocks: int | None = None) -> DataFrame:
    """The archive day, hour and part of each distinct record, without its text.

    Within a local day and hour, lines are ordered by (timestamp, partition,
    offset) and a line's part is (bytes of earlier lines, each + 1 for its
    newline) div ``max_bytes``.  The running byte count is a prefix sum spread
    over evenly sized ranges, so a busy hour is not one task.
    """
    sizes = distinct_records(lines.select(*POSITION, "timestamp",
                                          (F.octet_length("line") + 1).cast("long").alias("nbytes")))
    shaped = sizes.select("*", local_day("timestamp", tz).alias("day"), local_hour("timestamp", tz).alias("hour"))
    scanned = ordered_prefix(shaped, ["timestamp", "partition", "offset"], "nbytes", "_before",
                             group_by=["day", "hour"], how="sum", blocks=blocks)
    return scanned.select(*POSITION, "day", "hour", (F.col("_before") / F.lit(int(max_bytes))).cast("int").alias("part"))


def archive_places_by_age(lines: DataFrame, tz: str = "Asia/Shanghai", max_bytes: int = ROLL_BYTES,
                          max_age_s: int = ROLL_AGE_S) -> DataFrame:
    """The archive day and part of each distinct record, without its text, and when its part began.

    A day's lines fill parts in the order of (timestamp, partition, offset).  A part closes once it holds
    ``max_bytes``, or ``max_age_s`` after its first record; full hours play no role.
    """
    sizes = distinct_records(lines.select(*POSITION, "timestamp", (F.octet_length("line") + 1).cast("long").alias("nbytes")))
    shaped = sizes.select(*POSITION, "nbytes", F.unix_micros("timestamp").alias("at"), local_day("timestamp", tz).alias("day"))
    parts = greedy_parts(shaped, "day", ["at", "partition", "offset"], size="nbytes", at="at", max_size=int(max_bytes),
                         max_span=int(max_age_s) * 1_000_000)
    return parts.select(*POSITION, "day", "part", F.timestamp_micros("part_start").alias("part_start"))


def archive_logs_by_size_or_age(spark: SparkSession, root: str, topic: str = DEFAULT_TOPIC, tz: str = "Asia/Shanghai",
                                max_bytes: int = ROLL_BYTES, max_age_s: int = ROLL_AGE_S) -> DataFrame:
    """Daily archive layout of a topic whose files close by size, or by age after their first record."""
    lines = topic_lines(read_table(spark, root, "topic_records"), topic)
    places = archive_places_by_age(lines, tz, max_bytes, max_age_s)
    return distinct_records(lines).join(places, POSITION).select(*POSITION, "day", "part", "part_start", "line")


def archive_parts(lines: DataFrame, tz: str = "Asia/Shanghai", max_bytes: int = ROLL_BYTES,
                  blocks: int | None = None) -> DataFrame:
    """Each distinct line with its archive day, hour and part (see ``archive_places``)."""
    return distinct_records(lines).join(archive_places(lines, tz, max_bytes, blocks), POSITION).select(
        *POSITION, "timestamp", "day", "hour", "part", "line")


def archive_logs_by_day(spark: SparkSession, root: str, topic: str = DEFAULT_TOPIC,
                        tz: str = "Asia/Shanghai", max_bytes: int = ROLL_BYTES) -> DataFrame:
    """Daily archive layout of a topic: day and hour in ``tz`` and the rolled part of each line."""
    records = read_table(spark, root, "topic_records").where(F.col("topic") == topic)
    return archive_parts(topic_lines(records), tz, max_bytes).drop("timestamp")


def archive_sequence_files(spark: SparkSession, root: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The (1, line) pairs written to sequence files, one per distinct record."""
    lines = topic_lines(distinct_records(read_table(spark, root, "topic_records")
                                         .where(F.col("topic") == topic)))
    return pair_with_one(lines.select(*POSITION, "line"))


def logs_to_cells(spark: SparkSession, root: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Cells for each distinct record, one row per record even within one millisecond."""
    lines = topic_lines(distinct_records(read_table(spark, root, "topic_records")
                                         .where(F.col("topic") == topic)))
    return line_cells(lines)


def logs_to_spread_cells(spark: SparkSession, root: str, topic: str = DEFAULT_TOPIC, ranges: int = RANGES) -> DataFrame:
    """The cells of ``logs_to_cells`` under keys that spread the writes of any moment over all key ranges."""
    cells = logs_to_cells(spark, root, topic).withColumnRenamed("row_key", "time_key")
    return cells.select("time_key", spread_key("time_key", ranges).alias("row_key"), key_range("time_key", ranges).alias("key_range"),
                        "family", "qualifier", "value")


def logs_to_cells_millis_key(spark: SparkSession, root: str, topic: str = DEFAULT_TOPIC,
                             family: str = "cf", qualifier: str = "data") -> DataFrame:
    """Cells keyed by ingest millisecond alone, as a per-millisecond writer leaves them.

    Lines sharing a millisecond write the same cell, and the last write wins:
    the greatest (timestamp, partition, offset).  ``lines`` counts the writes
    to the cell and ``overwritten`` the lines a reader no longer sees.
    """
    lines = topic_lines(distinct_records(read_table(spark, root, "topic_records")
                                         .where(F.col("topic") == topic)))
    last = F.max(F.struct("timestamp", "partition", "offset", "line"))
    return (lines.groupBy(epoch_ms("timestamp").cast("string").alias("row_key"))
            .agg(last.alias("_last"), F.count(F.lit(1)).alias("lines"))
            .select("row_key", F.lit(family).alias("family"), F.lit(qualifier).alias("qualifier"),
                    F.encode(F.col("_last.line"), "UTF-8").alias("value"), "lines",
                    (F.col("lines") - 1).alias("overwritten")))


def logs_to_relational_rows(spark: SparkSession, root: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """One ``name`` row per record, duplicates included, as appended to a relational table."""
    return topic_lines(read_table(spark, root, "topic_records"), topic).select(F.col("line").alias("name"))


def ingest_logs_to_index(spark: SparkSession, root: str, topic: str = DEFAULT_TOPIC,
                         index_name: str | None = None, doc_type: str | None = None) -> DataFrame:
    """The documents a topic ingests into its index, one per distinct record.

    Index and type default to the topic's catalogue entry.
    """
    records = read_table(spark, root, "topic_records").where(F.col("topic") == topic)
    return _documents(spark, root, records, topic, index_name, doc_type)


def bulk_index_logs(spark: SparkSession, root: str, longest_data: int = 10_000, max_documents: int = MAX_DOCUMENTS,
                    max_bytes: int = MAX_BYTES) -> DataFrame:
    """Rehearse a bulk load of all indexed topics: each document, and whether an engine would store or refuse it.

    The engine is one that takes up to ``longest_data`` bytes of data and fails every first attempt.  A real
    load passes its own connection to ``sinks.bulk.send_documents``.
    """
    targets = read_table(spark, root, "topics").where("index_name is not null").select(
        "topic", F.col("index_name").alias("_index"), F.col("doc_type").alias("_type"))
    lines = topic_lines(distinct_records(read_table(spark, root, "topic_records").select(*POSITION, "timestamp", "value")))
    documents = index_documents(lines.join(targets, "topic"), F.col("_index"), F.col("_type"))
    return send_documents(documents, partial(RehearsalEngine, int(longest_data)), max_documents=max_documents, max_bytes=max_bytes,
                          wait_s=0)


def offsets_from_time(records: DataFrame, start: str) -> DataFrame:
    """Per topic and partition, the smallest offset whose record time is at or after ``start`` (``start_offset``)."""
    return (records.where(F.col("timestamp") >= F.lit(start).cast("timestamp"))
            .groupBy("topic", "partition").agg(F.min("offset").alias("start_offset")))


def reingest_from_time(spark: SparkSession, root: str, topic: str = DEFAULT_TOPIC, start: str = "2026-03-05T13:20:00Z",
                       index_name: str | None = None, doc_type: str | None = None) -> DataFrame:
    """The documents that a replay of a topic from ``start`` on stores again, with the ids they have already.

    Each partition restarts at its first record from that time; later offsets are
    replayed whatever their own time.  Storing them with ``sinks.index`` replaces the
    documents of an incident without duplicates.
    """
    records = read_table(spark, root, "topic_records").where(F.col("topic") == topic)
    replayed = (records.join(offsets_from_time(records, start), ["topic", "partition"])
                .where(F.col("offset") >= F.col("start_offset")).select(*records.columns))
    return _documents(spark, root, replayed, topic, index_name, doc_type)


def _documents(spark: SparkSession, root: str, records: DataFrame, topic: str, index_name: str | None,
               doc_type: str | None) -> DataFrame:
    lines = topic_lines(distinct_records(records.select(*POSITION, "timestamp", "value")))
    if index_name is None or doc_type is None:
        catalogue = (read_table(spark, root, "topics").where(F.col("topic") == topic)
                     .select("topic", F.col("index_name").alias("_index"), F.col("doc_type").alias("_type")))
        lines = lines.join(catalogue, "topic", "left")
    idx = F.lit(index_name) if index_name is not None else F.col("_index")
    typ = F.lit(doc_type) if doc_type is not None else F.col("_type")
    return index_documents(lines, idx, typ)

"""Jobs over stored topic records: hygiene, validation and ingest statistics.

Records have the topic-source schema (key, value, topic, partition, offset,
timestamp, timestampType).  A record is its (topic, partition, offset); replays
repeat a position with an identical row, and every job counts a position once.
Columns not needed are dropped before the first shuffle so that large values
only travel where a job needs them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtide.functions.text import decode_utf8, is_utf8, log_event_ms, words
from logtide.functions.time import epoch_ms, local_day, utc_floor
from logtide.operators.ordered import ordered_prefix
from logtide.operators.records import POSITION, distinct_records, records_with_replays
from logtide.sources.tables import read_table

MICROS_PER_MINUTE = 60_000_000


def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "topic_records")


def dedupe_replayed_records(spark: SparkSession, root: str) -> DataFrame:
    """One row per (topic, partition, offset) with its columns and ``replays`` (copies - 1)."""
    deduped = records_with_replays(_records(spark, root))
    return deduped.select("topic", "partition", "offset", "key", "value", "timestamp", "timestampType", "replays")


def validate_topic_records(spark: SparkSession, root: str) -> DataFrame:
    """Failing record positions with their first reason and number of copies.

    Reasons in order: unknown_topic, bad_partition, null_value, empty_value,
    invalid_utf8, conflicting_copies.  The value checks run before the
    shuffle, and copies are compared through 128 bits of row digest (a 64-bit
    and a 32-bit hash of the whole row and a CRC of the value), so a position
    moves about 40 bytes instead of its value; the checks of the copy with
    the smallest digest are reported.
    """
    row = [F.col(c) for c in ("key", "value", "timestamp", "timestampType")]
    checks = (_records(spark, root)
              .select(*POSITION,
                      F.struct(F.xxhash64(*row).alias("h1"), F.hash(*row).alias("h2"),
                               F.crc32(F.coalesce("value", F.lit(b"").cast("binary"))).alias("h3")).alias("digest"),
                      F.col("value").isNull().alias("null_value"),
                      (F.octet_length("value") == 0).alias("empty_value"),
                      (~is_utf8("value")).alias("invalid_utf8")))
    positions = (checks.groupBy(*POSITION)
                 .agg(F.count(F.lit(1)).alias("copies"),
                      F.min(F.struct("digest", "null_value", "empty_value", "invalid_utf8")).alias("lo"),
                      F.max("digest").alias("hi")))
    catalogue = read_table(spark, root, "topics").select("topic", "partitions")
    reason = (F.when(F.col("partitions").isNull(), F.lit("unknown_topic"))
              .when((F.col("partition") < 0) | (F.col("partition") >= F.col("partitions")), F.lit("bad_partition"))
              .when(F.col("lo.null_value"), F.lit("null_value"))
              .when(F.col("lo.empty_value"), F.lit("empty_value"))
              .when(F.col("lo.invalid_utf8"), F.lit("invalid_utf8"))
              .when(F.col("lo.digest") != F.col("hi"), F.lit("conflicting_copies")))
    return (positions.join(catalogue, "topic", "left")
            .select(*POSITION, reason.alias("reason"), "copies")
            .where(F.col("reason").isNotNull()))


def ingest_rate_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Records, value bytes and null values per topic and UTC minute of record time."""
    slim = _records(spark, root).select(*POSITION, "timestamp", F.octet_length("value").alias("bytes"))
    return (distinct_records(slim)
            .groupBy("topic", utc_floor("timestamp", MICROS_PER_MINUTE).alias("minute_start"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("bytes"),
                 F.count_if(F.col("bytes").isNull()).alias("null_values")))


def partition_skew(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition: records, bytes, distinct keys and the most frequent key with its share.

    Counted per (partition, key) first, so the second aggregation sees one
    row per key; the hot key is combined map-side.
    """
    slim = _records(spark, root).select(*POSITION, "key", F.octet_length("value").alias("bytes"))
    per_key = (distinct_records(slim)
               .groupBy("topic", "partition", "key")
               .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes")))
    # Non-null keys first, then most records, then smallest key bytes.
    rank = F.struct(F.col("key").isNull().alias("no_key"), (-F.col("n")).alias("neg_n"), F.col("key"), F.col("n"))
    top = F.min(rank)
    return (per_key.groupBy("topic", "partition")
            .agg(F.sum("n").cast("long").alias("records"), F.sum("bytes").cast("long").alias("bytes"),
                 F.count("key").alias("keys"), top.alias("_top"))
            .select("topic", "partition", "records", "bytes", "keys",
                    decode_utf8(F.col("_top.key")).alias("top_key"),
                    F.when(F.col("_top.key").isNull(), F.lit(0)).otherwise(F.col("_top.n")).cast("long")
                    .alias("top_key_records"))
            .withColumn("top_key_share", (F.col("top_key_records") / F.col("records")).cast("double")))


def error_lines_per_key_minute(spark: SparkSession, root: str,
                               topics: Sequence[str] = ("prod-app-json", "prod-app-text")) -> DataFrame:
    """Records and records containing ERROR (case-sensitive) per topic, service key and UTC minute."""
    slim = (_records(spark, root)
            .where(F.col("topic").isin(list(topics)) & F.col("value").isNotNull())
            .select(*POSITION, "key", "timestamp", decode_utf8("value").contains("ERROR").alias("is_error")))
    return (distinct_records(slim)
            .groupBy("topic", decode_utf8("key").alias("service"),
                     utc_floor("timestamp", MICROS_PER_MINUTE).alias("minute_start"))
            .agg(F.count(F.lit(1)).alias("records"), F.count_if("is_error").alias("errors")))


def heavy_hitter_keys(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` message keys with the most records across all topics, ranked.

    Counts are exact: a per-key count with map-side partial aggregation costs
    one row per distinct key per task, and top-k is taken per task before the
    final merge (TakeOrderedAndProject), so no task sees more than k rows
    beyond its own.
    """
    slim = _records(spark, root).where(F.col("key").isNotNull()).select(*POSITION, "key")
    counts = (distinct_records(slim)
              .groupBy(decode_utf8("key").alias("key"))
              .agg(F.count(F.lit(1)).alias("est_records")))
    top = counts.orderBy(F.desc("est_records"), F.asc("key")).limit(int(k))
    order = Window.orderBy(F.desc("est_records"), F.asc("key"))
    return top.select("key", "est_records", F.row_number().over(order).cast("int").alias("rank"))


def distinct_log_lines_per_day(spark: SparkSession, root: str, tz: str = "Asia/Shanghai",
                               lg_config_k: int = 16) -> DataFrame:
    """Per topic and local day: exact records and estimated distinct values.

    Values are reduced to a 64-bit hash before the shuffle, and distinct
    values are counted with a mergeable HyperLogLog sketch of 2^lg_config_k
    slots (relative standard error about 1.04 / sqrt(2^lg_config_k), 0.4% at
    the default), a fixed-size binary per group whatever the volume.
    """
    slim = (_records(spark, root).where(F.col("value").isNotNull())
            .select(*POSITION, "timestamp", F.xxhash64("value").alias("h")))
    return (distinct_records(slim)
            .groupBy("topic", local_day("timestamp", tz).alias("day"))
            .agg(F.count(F.lit(1)).alias("records"), F.hll_sketch_agg("h", lg_config_k).alias("_sketch"))
            .select("topic", "day", "records", F.hll_sketch_estimate("_sketch").cast("double").alias("distinct_est")))


def log_word_count(spark: SparkSession, root: str, topic: str = "prod-app-json") -> DataFrame:
    """Word counts over a topic's lines, split at single spaces, case kept."""
    lines = (_records(spark, root).where((F.col("topic") == topic) & F.col("value").isNotNull())
             .select(*POSITION, "value"))
    return (distinct_records(lines)
            .select(F.explode(words(decode_utf8("value"))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))



def offset_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Ranges of offsets missing between consecutive stored records of a partition.

    One row per gap: topic, partition, gap_start, gap_end (inclusive) and
    missing.  The previous stored offset comes from the ordered prefix scan
    (the greatest earlier offset), so a hot partition is split across tasks.
    """
    positions = distinct_records(_records(spark, root).select(*POSITION))
    scanned = ordered_prefix(positions.withColumn("_o", F.col("offset")), ["offset"], "_o", "previous",
                             group_by=["topic", "partition"], how="max")
    return (scanned.where(F.col("offset") - F.col("previous") > 1)
            .select("topic", "partition", (F.col("previous") + 1).alias("gap_start"),
                    (F.col("offset") - 1).alias("gap_end"),
                    (F.col("offset") - F.col("previous") - 1).alias("missing")))


def replayed_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive stored records delivered more than once (replays after restarts).

    Per partition, stored positions are numbered in offset order; a run is a
    maximal stretch of replayed positions with no position in between that
    arrived once.  One row per run: topic, partition, first_offset,
    last_offset, records, extra_copies, first_at and last_at (record times).
    Both position counters come from one ordered prefix scan.
    """
    positions = (_records(spark, root)
                 .groupBy(*POSITION).agg(F.count(F.lit(1)).alias("copies"), F.any_value("timestamp").alias("ts"))
                 .withColumn("_one", F.lit(1).cast("long"))
                 .withColumn("_replayed", (F.col("copies") > 1).cast("long")))
    scanned = ordered_prefix(positions, ["offset"], ["_one", "_replayed"], ["_before", "_replayed_before"],
                             group_by=["topic", "partition"], how="sum")
    runs = scanned.where(F.col("copies") > 1).withColumn("run", F.col("_before") - F.col("_replayed_before"))
    return (runs.groupBy("topic", "partition", "run")
            .agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
                 F.count(F.lit(1)).alias("records"), F.sum(F.col("copies") - 1).cast("long").alias("extra_copies"),
                 F.min("ts").alias("first_at"), F.max("ts").alias("last_at"))
            .drop("run"))


def log_event_delay_quantiles(spark: SparkSession, root: str,
                              topics: Sequence[str] = ("prod-app-json", "prod-app-text"),
                              tz: str = "Asia/Shanghai", accuracy: int = 10_000) -> DataFrame:
    """How long log lines take from the application to the broker, per topic, service and hour.

    delay_ms = record timestamp - the time the application wrote in the line
    (``functions.log_event_ms``).  Per topic, service (message key) and UTC
    hour of record time: lines, lines whose time could not be read, and the
    50th/95th/99th percentiles of delay_ms from a mergeable sketch.
    """
    slim = (_records(spark, root)
            .where(F.col("topic").isin(list(topics)) & F.col("value").isNotNull())
            .select(*POSITION, "key", "timestamp", log_event_ms(decode_utf8("value"), tz).alias("event_ms")))
    delay = F.when(F.col("event_ms").isNotNull(), epoch_ms("timestamp") - F.col("event_ms"))
    q = F.percentile_approx(delay, [0.5, 0.95, 0.99], accuracy)
    return (distinct_records(slim)
            .groupBy("topic", decode_utf8("key").alias("service"),
                     utc_floor("timestamp", 3_600_000_000).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("lines"), F.count_if(F.col("event_ms").isNull()).alias("unparsed"),
                 q.alias("_q"))
            .select("topic", "service", "hour_start", "lines", "unparsed",
                    *[F.col("_q")[i].cast("long").alias(name) for i, name in enumerate(["p50_ms", "p95_ms", "p99_ms"])]))

# Expected results as DuckDB SQL (, over views named topic_records and topics) stating results above.

DEDUPE_REPLAYED_RECORDS_SQL = """
SELECT topic, "partition", "offset", any_value(key) AS key, any_value(value) AS value,
       any_value("timestamp") AS "timestamp", any_value(timestampType) AS timestampType, count(*) - 1 AS replays
FROM topic_records GROUP BY topic, "partition", "offset\""""

VALIDATE_TOPIC_RECORDS_SQL = """
WITH p AS (
    SELECT topic, "partition", "offset", count(*) AS copies, any_value(value) AS value,
           count(DISTINCT (key, value, "timestamp", timestampType)) AS variants
    FROM topic_records GROUP BY topic, "partition", "offset"
),
r AS (
    SELECT p.*, t.partitions,
           CASE WHEN t.topic IS NULL THEN 'unknown_topic'
                WHEN p."partition" < 0 OR p."partition" >= t.partitions THEN 'bad_partition'
                WHEN p.value IS NULL THEN 'null_value'
                WHEN octet_length(p.value) = 0 THEN 'empty_value'
                WHEN try(decode(p.value)) IS NULL THEN 'invalid_utf8'
                WHEN p.variants > 1 THEN 'conflicting_copies' END AS reason
    FROM p LEFT JOIN topics t ON p.topic = t.topic
)
SELECT topic, "partition", "offset", reason, copies FROM r WHERE reason IS NOT NULL"""

INGEST_RATE_PER_MINUTE_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", octet_length(value) AS bytes FROM topic_records)
SELECT topic, to_timestamp(floor(epoch_us("timestamp") / 60000000) * 60) AS minute_start, count(*) AS records,
       CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes, count(*) FILTER (WHERE bytes IS NULL) AS null_values
FROM d GROUP BY 1, 2"""

HEAVY_HITTER_KEYS_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", key FROM topic_records WHERE key IS NOT NULL),
c AS (SELECT decode(key) AS key, count(*) AS est_records FROM d GROUP BY 1)
SELECT key, est_records, CAST(row_number() OVER (ORDER BY est_records DESC, key) AS INTEGER) AS rank
FROM c ORDER BY est_records DESC, key LIMIT 10"""

PARTITION_SKEW_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", key, octet_length(value) AS bytes FROM topic_records),
k AS (SELECT topic, "partition", key, count(*) AS n, coalesce(sum(bytes), 0) AS bytes FROM d GROUP BY ALL),
top AS (
    SELECT topic, "partition", arg_min(key, (-n, key)) AS top_key, max(n) AS top_n
    FROM k WHERE key IS NOT NULL GROUP BY ALL
),
tot AS (
    SELECT topic, "partition", CAST(sum(n) AS BIGINT) AS records, CAST(sum(bytes) AS BIGINT) AS bytes,
           count(key) AS keys
    FROM k GROUP BY ALL
)
SELECT tot.topic, tot."partition", records, bytes, keys, decode(top_key) AS top_key,
       CAST(coalesce(top_n, 0) AS BIGINT) AS top_key_records, coalesce(top_n, 0) / records AS top_key_share
FROM tot LEFT JOIN top USING (topic, "partition")"""

OFFSET_GAPS_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_records),
p AS (SELECT *, lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS previous FROM d)
SELECT topic, "partition", previous + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - previous - 1 AS missing
FROM p WHERE "offset" - previous > 1"""

REPLAYED_RUNS_SQL = """
WITH d AS (
    SELECT topic, "partition", "offset", count(*) AS copies, any_value("timestamp") AS ts
    FROM topic_records GROUP BY ALL
),
n AS (
    SELECT *, row_number() OVER w - sum(CASE WHEN copies > 1 THEN 1 ELSE 0 END) OVER w AS run
    FROM d WINDOW w AS (PARTITION BY topic, "partition" ORDER BY "offset")
)
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS records,
       CAST(sum(copies - 1) AS BIGINT) AS extra_copies, min(ts) AS first_at, max(ts) AS last_at
FROM n WHERE copies > 1 GROUP BY topic, "partition", run"""

# ASCII bytes never belong to an ill-formed UTF-8 sequence, so the decoded line
# contains ERROR exactly when the raw bytes do; the hex match is kept byte-aligned.
ERROR_LINES_PER_KEY_MINUTE_SQL = """
WITH d AS (
    SELECT DISTINCT topic, "partition", "offset", key, "timestamp", value FROM topic_records
    WHERE topic IN ('prod-app-json', 'prod-app-text') AND value IS NOT NULL
)
SELECT topic, decode(key) AS service, to_timestamp(floor(epoch_us("timestamp") / 60000000) * 60) AS minute_start,
       count(*) AS records, count(*) FILTER (WHERE regexp_matches(hex(value), '^(?:..)*?4552524F52')) AS errors
FROM d GROUP BY 1, 2, 3"""

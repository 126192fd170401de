"""Jobs over landed tick lines (``key,millis`` text lines in collector folders).

Input rows are (path, line_no, modified, line).  A (path, line_no) pair is one
line; a file delivered twice repeats its rows identically, so each pair counts
once.  Arrival order is (modified, path, line_no).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.functions.ticks import parse_tick_line, tick_key_int
from logtide.functions.time import MICROS_PER_HOUR, epoch_ms, local_day, utc_floor, window_start
from logtide.operators.lateness import is_late, window_end, with_watermark_before
from logtide.operators.ordered import ordered_prefix
from logtide.operators.windows import (
    tag_sizes,
    window_concat,
    window_sums,
    window_totals_with_side_output,
)
from logtide.sources.tables import read_table

ARRIVAL = ["modified", "path", "line_no"]
LINE_ID = ["path", "line_no"]


def parse_lines(df: DataFrame) -> DataFrame:
    """Add key, raw, ms and reason parsed from ``line``."""
    p = parse_tick_line("line")
    return df.select("*", p["key"].alias("key"), p["raw"].alias("raw"), p["ms"].alias("ms"),
                     p["reason"].alias("reason"))


def distinct_tick_lines(lines: DataFrame) -> DataFrame:
    """One parsed row per (path, line_no): key, raw, ms and reason (null when valid)."""
    return parse_lines(lines.select(*ARRIVAL, "line").distinct())


def valid_tick_lines(lines: DataFrame, on_error: str = "skip", copies: bool = False) -> DataFrame:
    """Distinct lines that pass validation; with ``copies``, repeated rows stay, for a later step that removes them.

    ``on_error="skip"`` leaves malformed lines out (see ``bad_tick_lines`` for
    the quarantine table); ``on_error="fail"`` fails the job on the first
    malformed line instead, naming the line and its reason.
    """
    parsed = parse_lines(lines.select(*ARRIVAL, "line")) if copies else distinct_tick_lines(lines)
    if on_error == "fail":
        failure = F.raise_error(F.format_string("malformed tick line %s:%d (%s)", "path", "line_no", "reason"))
        parsed = parsed.withColumn("reason", F.when(F.col("reason").isNotNull(), failure.cast("string")))
    elif on_error != "skip":
        raise ValueError("on_error must be 'skip' or 'fail'")
    return parsed.where(F.col("reason").isNull())


def tick_line_audit(lines: DataFrame, columns: list[str], delay_ms: int = 0, blocks: int | None = None) -> DataFrame:
    """Every distinct line with the watermark it met on arrival.

    Columns: modified, path, line_no, ms (null when malformed), watermark_ms and
    those of ``line, copies, key, raw, reason`` that ``columns`` names; the scan
    stores its rows, so name no more than the job needs.  Malformed lines keep
    their row but do not move the watermark.  Copies are removed first by a hash
    aggregate that combines them map-side, so even a line delivered a huge number
    of times costs one row per task before the range partitioning of the scan.
    """
    once = parse_lines(lines.groupBy(*ARRIVAL, "line").agg(F.count(F.lit(1)).alias("copies")))
    return with_watermark_before(once.select(*ARRIVAL, "ms", *columns), ARRIVAL, "ms", delay_ms=delay_ms, blocks=blocks)


def valid_line_audit(lines: DataFrame, columns: list[str], delay_ms: int = 0, blocks: int | None = None) -> DataFrame:
    """``tick_line_audit`` of the valid lines alone; malformed ones never enter the scan."""
    return with_watermark_before(valid_tick_lines(lines).select(*ARRIVAL, "ms", *columns), ARRIVAL, "ms",
                                 delay_ms=delay_ms, blocks=blocks)


def bad_tick_lines(lines: DataFrame) -> DataFrame:
    """Malformed lines with the first reason each fails: path, line_no, line, reason."""
    return (distinct_tick_lines(lines).where(F.col("reason").isNotNull())
            .select("path", "line_no", "line", "reason"))


def quarantine_bad_tick_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every malformed landed line with its reason, for a quarantine table."""
    return bad_tick_lines(read_table(spark, root, "tick_lines"))


def lateness_audit(spark: SparkSession, root: str, size_s: int = 10, delay_ms: int = 0) -> DataFrame:
    """Each valid line beside the watermark it met and whether a watermark drops it."""
    size_ms = int(size_s) * 1000
    audit = valid_line_audit(read_table(spark, root, "tick_lines"), ["key"], delay_ms)
    return (audit
            .select("path", "line_no", "key", F.col("ms").alias("event_ms"),
                    window_end("ms", size_ms).alias("window_end_ms"), "watermark_ms",
                    is_late("ms", size_ms).alias("is_late")))


def late_lines_per_window(spark: SparkSession, root: str, size_s: int = 10, delay_ms: int = 0) -> DataFrame:
    """Per key and window, lines kept and lines dropped as late (a late-data side output)."""
    size_ms = int(size_s) * 1000
    audit = valid_line_audit(read_table(spark, root, "tick_lines"), ["key"], delay_ms)
    late = is_late("ms", size_ms)
    return (audit
            .groupBy("key", window_start("ms", size_ms).alias("window_start_ms"))
            .agg(F.count_if(~late).alias("on_time"), F.count_if(late).alias("late"),
                 F.coalesce(F.sum(F.when(late, F.col("ms"))), F.lit(0)).cast("long").alias("late_total"))
            .select("key", "window_start_ms", (F.col("window_start_ms") + size_ms).alias("window_end_ms"),
                    "on_time", "late", "late_total"))


def collector_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per collector folder and UTC day: files, lines, malformed, late and repeated rows."""
    audit = tick_line_audit(read_table(spark, root, "tick_lines"), ["copies"])
    late = F.col("ms").isNotNull() & is_late("ms", 10_000)
    return (audit
            .groupBy(F.regexp_extract("path", r"^(.*)/[^/]*$", 1).alias("collector"),
                     local_day("modified").alias("day"))
            .agg(F.count_distinct("path").alias("files"), F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.col("ms").isNull()).alias("malformed"),
                 F.count_if(late).alias("late"),
                 F.sum(F.col("copies") - 1).cast("long").alias("repeated_rows")))


def _on_time(audit: DataFrame, sizes_s: list[int]) -> DataFrame:
    tagged = tag_sizes(audit, sizes_s)
    return tagged.where(~is_late("ms", F.col("size_s").cast("long") * 1000))


def tick_window_sums(spark: SparkSession, root: str) -> DataFrame:
    """Per-key 60 s and 20 s window sums of on-time lines, windows still open included.

    This is the final state of the streaming job (``streaming.tick_windows``):
    a line is dropped when its window had closed under a zero-delay watermark.
    """
    audit = valid_line_audit(read_table(spark, root, "tick_lines"), ["key"])
    return window_sums(_on_time(audit, [60, 20]), None)


def tick_window_concat(spark: SparkSession, root: str) -> DataFrame:
    """Per-key 10 s windows folding on-time raw values in arrival order: 'Start: - v1 - v2'."""
    audit = valid_line_audit(read_table(spark, root, "tick_lines"), ["key", "raw"])
    return window_concat(_on_time(audit, [10]), 10, ARRIVAL)


def tick_window_totals_with_side_output(spark: SparkSession, root: str) -> DataFrame:
    """Per-key 30 s totals of on-time lines: main rows except integer key 1111, side rows for all.

    The watermark advances on every valid line; lines whose key is not a
    32-bit integer are then set aside and not aggregated.
    """
    audit = valid_line_audit(read_table(spark, root, "tick_lines"), ["key"])
    rows = _on_time(audit, [30]).withColumn("key_int", tick_key_int("key")).where(F.col("key_int").isNotNull())
    return window_totals_with_side_output(rows, 30)


def tick_window_sums_per_trigger(spark: SparkSession, root: str, interval_s: int = 20) -> DataFrame:
    """The windows of ``tick_window_sums``, each with the trigger at which a stream emits it.

    A trigger takes the files modified within one ``interval_s``.  A window closes at
    the first arriving line, of any key, whose time is at or past its last millisecond;
    ``trigger_end_ms`` is the end of the trigger holding that line, or null for windows
    that only the flush at the end of input emits.

    Arrival goes by modification time, so that trigger is the earliest among all lines
    with such times.  Lines are first reduced to one row per 20 s of event time; a
    prefix scan from the latest times down then finds the minimum for each window end.
    """
    lines, step = read_table(spark, root, "tick_lines"), int(interval_s) * 1000
    ms, ends = F.col("ms"), [window_end("ms", size * 1000) for size in (60, 20)]
    # A line closes every window that ends at or before `reach`; windows' own ends only ask.
    reach = window_start(ms + 1, 20_000)
    asked = F.array(F.struct(reach.alias("end"), (window_start(epoch_ms("modified"), step) + step).alias("trigger")),
                    *(F.struct(e.alias("end"), F.lit(None).cast("long").alias("trigger")) for e in ends))
    closings = (valid_tick_lines(lines).select(F.inline(asked)).groupBy("end").agg(F.min("trigger").alias("trigger"))
                .select((-F.col("end")).alias("down"), (-F.col("trigger")).alias("sooner")))
    later = ordered_prefix(closings, ["down"], "sooner", "from_later")
    emitted = later.select((-F.col("down")).alias("window_end_ms"), (-F.greatest("sooner", "from_later")).alias("trigger_end_ms"))
    return (tick_window_sums(spark, root).join(emitted, "window_end_ms", "left")
            .select("size_s", "key", "window_start_ms", "window_end_ms", "total", "trigger_end_ms"))


def backfill_window_sums(spark: SparkSession, root: str) -> DataFrame:
    """Per-key 60 s and 20 s window sums over every valid line, late ones included."""
    return window_sums(valid_tick_lines(read_table(spark, root, "tick_lines")), [60, 20])


def backfill_window_concat(spark: SparkSession, root: str) -> DataFrame:
    """Per-key 10 s window concatenations over every valid line, in arrival order."""
    return window_concat(valid_tick_lines(read_table(spark, root, "tick_lines"), copies=True), 10, ARRIVAL, copies=True)


def backfill_window_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per-key 30 s totals over every valid line with an integer key, main and side rows."""
    rows = (valid_tick_lines(read_table(spark, root, "tick_lines"))
            .withColumn("key_int", tick_key_int("key")).where(F.col("key_int").isNotNull()))
    return window_totals_with_side_output(rows, 30)


def watermark_delay_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Per UTC arrival hour: valid lines and the 50th/95th/99th percentiles of arrival - event time.

    ``percentile_approx`` is a mergeable sketch, aggregated partially per task;
    its rank error is 1/accuracy of the lines in the hour.
    """
    valid = valid_tick_lines(read_table(spark, root, "tick_lines"))
    delay = (epoch_ms("modified") - F.col("ms")).alias("delay_ms")
    q = F.percentile_approx(delay, [0.5, 0.95, 0.99], accuracy)
    return (valid
            .groupBy(utc_floor("modified", MICROS_PER_HOUR).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
            .select("hour_start", "lines", F.col("_q")[0].cast("long").alias("p50_ms"),
                    F.col("_q")[1].cast("long").alias("p95_ms"), F.col("_q")[2].cast("long").alias("p99_ms")))


# Expected results as DuckDB SQL (, over a view named tick_lines) stating the results above.

# One parsed row per distinct (path, line_no); key, raw and ms are null unless valid.
TICK_LINES_PARSED_SQL = """
distinct_lines AS (
    SELECT DISTINCT ON (path, line_no) path, line_no, modified, line FROM tick_lines
),
split_lines AS (
    SELECT *, string_split(line, ',') AS f FROM distinct_lines
),
parsed AS (
    SELECT path, line_no, modified, line,
           CASE WHEN line IS NULL THEN 'null_line'
                WHEN len(f) < 2 THEN 'missing_field'
                WHEN NOT regexp_full_match(f[2], '[+-]?[0-9]+') OR TRY_CAST(f[2] AS BIGINT) IS NULL THEN 'bad_value'
                WHEN TRY_CAST(f[2] AS BIGINT) NOT BETWEEN -62135596800000 AND 253402300799999
                    THEN 'out_of_time_range'
           END AS reason,
           f[1] AS f1, f[2] AS f2, TRY_CAST(f[2] AS BIGINT) AS f2_long
    FROM split_lines
),
valid AS (
    SELECT path, line_no, modified, f1 AS key, f2 AS raw, f2_long AS ms FROM parsed WHERE reason IS NULL
),
audited AS (
    SELECT *, greatest(coalesce(max(ms) OVER (ORDER BY modified, path, line_no
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0), 0)
              AS watermark_ms
    FROM valid
)"""

QUARANTINE_BAD_TICK_LINES_SQL = f"""WITH {TICK_LINES_PARSED_SQL}
SELECT path, line_no, line, reason FROM parsed WHERE reason IS NOT NULL"""

LATENESS_AUDIT_SQL = f"""WITH {TICK_LINES_PARSED_SQL}
SELECT path, line_no, key, ms AS event_ms, ms - (((ms % 10000) + 10000) % 10000) + 10000 AS window_end_ms,
       watermark_ms, ms - (((ms % 10000) + 10000) % 10000) + 10000 - 1 <= watermark_ms AS is_late
FROM audited"""

LATE_LINES_PER_WINDOW_SQL = f"""WITH {TICK_LINES_PARSED_SQL},
flagged AS (
    SELECT key, ms, ms - (((ms % 10000) + 10000) % 10000) AS ws,
           ms - (((ms % 10000) + 10000) % 10000) + 10000 - 1 <= watermark_ms AS late
    FROM audited
)
SELECT key, ws AS window_start_ms, ws + 10000 AS window_end_ms,
       count(*) FILTER (WHERE NOT late) AS on_time, count(*) FILTER (WHERE late) AS late,
       CAST(coalesce(sum(ms) FILTER (WHERE late), 0) AS BIGINT) AS late_total
FROM flagged GROUP BY key, ws"""

COLLECTOR_QUALITY_REPORT_SQL = f"""WITH {TICK_LINES_PARSED_SQL},
copies AS (SELECT path, line_no, count(*) AS n FROM tick_lines GROUP BY path, line_no),
late_lines AS (
    SELECT path, line_no FROM audited
    WHERE ms - (((ms % 10000) + 10000) % 10000) + 10000 - 1 <= watermark_ms
)
SELECT regexp_extract(p.path, '^(.*)/[^/]*$', 1) AS collector,
       CAST(CAST(timezone('UTC', p.modified) AS DATE) AS VARCHAR) AS day,
       count(DISTINCT p.path) AS files, count(*) AS lines,
       count(*) FILTER (WHERE p.reason IS NOT NULL) AS malformed,
       count(l.path) AS late, CAST(sum(c.n - 1) AS BIGINT) AS repeated_rows
FROM parsed p JOIN copies c USING (path, line_no) LEFT JOIN late_lines l USING (path, line_no)
GROUP BY 1, 2"""

_SIZES_SQL = "(SELECT unnest([60, 20]) AS size_s)"

BACKFILL_WINDOW_SUMS_SQL = f"""WITH {TICK_LINES_PARSED_SQL},
tagged AS (
    SELECT v.key, v.ms, s.size_s, v.ms - (((v.ms % (s.size_s * 1000)) + s.size_s * 1000) % (s.size_s * 1000)) AS ws
    FROM valid v CROSS JOIN {_SIZES_SQL} s
)
SELECT CAST(size_s AS INTEGER) AS size_s, key, ws AS window_start_ms, ws + size_s * 1000 AS window_end_ms,
       CAST(sum(ms) AS BIGINT) AS total
FROM tagged GROUP BY size_s, key, ws"""

TICK_WINDOW_SUMS_SQL = f"""WITH {TICK_LINES_PARSED_SQL},
tagged AS (
    SELECT a.key, a.ms, s.size_s, a.watermark_ms,
           a.ms - (((a.ms % (s.size_s * 1000)) + s.size_s * 1000) % (s.size_s * 1000)) AS ws
    FROM audited a CROSS JOIN {_SIZES_SQL} s
)
SELECT CAST(size_s AS INTEGER) AS size_s, key, ws AS window_start_ms, ws + size_s * 1000 AS window_end_ms,
       CAST(sum(ms) AS BIGINT) AS total
FROM tagged WHERE ws + size_s * 1000 - 1 > watermark_ms GROUP BY size_s, key, ws"""

TICK_WINDOW_SUMS_PER_TRIGGER_SQL = f"""WITH sums AS ({TICK_WINDOW_SUMS_SQL}),
{TICK_LINES_PARSED_SQL},
ends AS (
    SELECT e.window_end_ms, min(epoch_us(v.modified) // 20000000 * 20000 + 20000) AS trigger_end_ms
    FROM (SELECT DISTINCT window_end_ms FROM sums) e JOIN valid v ON v.ms >= e.window_end_ms - 1
    GROUP BY e.window_end_ms
)
SELECT s.*, e.trigger_end_ms FROM sums s LEFT JOIN ends e USING (window_end_ms)"""

BACKFILL_WINDOW_CONCAT_SQL = f"""WITH {TICK_LINES_PARSED_SQL}
SELECT key, ms - (((ms % 10000) + 10000) % 10000) AS window_start_ms,
       ms - (((ms % 10000) + 10000) % 10000) + 10000 AS window_end_ms,
       'Start:' || string_agg(' - ' || raw, '' ORDER BY modified, path, line_no) AS result
FROM valid GROUP BY 1, 2, 3"""

TICK_WINDOW_CONCAT_SQL = f"""WITH {TICK_LINES_PARSED_SQL}
SELECT key, ms - (((ms % 10000) + 10000) % 10000) AS window_start_ms,
       ms - (((ms % 10000) + 10000) % 10000) + 10000 AS window_end_ms,
       'Start:' || string_agg(' - ' || raw, '' ORDER BY modified, path, line_no) AS result
FROM audited WHERE ms - (((ms % 10000) + 10000) % 10000) + 10000 - 1 > watermark_ms GROUP BY 1, 2, 3"""

_TOTALS_SQL = """
totals AS (
    SELECT key, any_value(key_int) AS key_int, ws, CAST(sum(ms) AS BIGINT) AS total
    FROM keyed GROUP BY key, ws
)
SELECT 'side' AS channel, key, key_int, ws AS window_start_ms, ws + 30000 AS window_end_ms, total,
       'sideout-' || CAST(total AS VARCHAR) AS payload
FROM totals
UNION ALL
SELECT 'main', key, key_int, ws, ws + 30000, total, CAST(total AS VARCHAR)
FROM totals WHERE key_int <> 1111"""

BACKFILL_WINDOW_TOTALS_SQL = f"""WITH {TICK_LINES_PARSED_SQL},
keyed AS (
    SELECT key, TRY_CAST(key AS INTEGER) AS key_int, ms, ms - (((ms % 30000) + 30000) % 30000) AS ws
    FROM valid WHERE regexp_full_match(key, '[+-]?[0-9]+') AND TRY_CAST(key AS INTEGER) IS NOT NULL
),{_TOTALS_SQL}"""

TICK_WINDOW_TOTALS_WITH_SIDE_OUTPUT_SQL = f"""WITH {TICK_LINES_PARSED_SQL},
keyed AS (
    SELECT key, TRY_CAST(key AS INTEGER) AS key_int, ms, ms - (((ms % 30000) + 30000) % 30000) AS ws
    FROM audited
    WHERE regexp_full_match(key, '[+-]?[0-9]+') AND TRY_CAST(key AS INTEGER) IS NOT NULL
      AND ms - (((ms % 30000) + 30000) % 30000) + 30000 - 1 > watermark_ms
),{_TOTALS_SQL}"""

"""Jobs over what applications log: one typed table of all their lines, and reports on their errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtide.functions.log_lines import FIELDS, json_line, log_fields, may_hold
from logtide.functions.time import local_day, utc_floor
from logtide.operators.ordered import ordered_prefix
from logtide.operators.records import POSITION, distinct_records
from logtide.plans.delivery import topic_lines
from logtide.session import materialize
from logtide.sources.tables import read_table

WINDOW_MINUTES = 10
HOUR_SECONDS = 3600


def log_table(records: DataFrame, tz: str = "Asia/Shanghai", level: str | None = None) -> DataFrame:
    """One typed row per distinct record with a value.

    ``readable`` is false, and all later columns null, for lines that are neither a
    complete JSON log line nor a classic text line; write them to a quarantine table
    and the others to the log table.  Text lines carry local times of zone ``tz``.
    With ``level``, a word of ASCII letters, only readable lines of that level are returned.
    """
    lines = topic_lines(distinct_records(records.select(*POSITION, "timestamp", "value")))
    if level is not None:
        # Spark moves this filter to the scan, so lines without the word are neither shuffled nor parsed.
        lines = lines.where(may_hold(F.col("line"), level))
    # A generator is computed once for each line, whatever is later selected from its result or filtered by it.
    parsed = lines.select(*POSITION, "line", F.explode(F.array(json_line(F.col("line")))).alias("_json"))
    read = parsed.select(*POSITION, F.explode(F.array(log_fields(F.col("line"), F.col("_json"), tz))).alias("_f"))
    table = read.select(*POSITION, F.col("_f").isNotNull().alias("readable"), *(F.col("_f")[n].alias(n) for n in FIELDS))
    return table if level is None else table.where(F.col("readable") & (F.col("level") == level))


def structured_log_table(spark: SparkSession, root: str, level: str | None = None) -> DataFrame:
    """The log lines of all application topics (payload ``json`` or ``text``) as one typed table, or those of one level."""
    topics = read_table(spark, root, "topics").where(F.col("payload").isin("json", "text"))
    return log_table(read_table(spark, root, "topic_records").join(topics, "topic", "left_semi"), level=level)


def _errors(spark: SparkSession, root: str) -> DataFrame:
    return structured_log_table(spark, root, "ERROR")


def _signature() -> Column:
    """The first line of a message with each number in it replaced by ``#``."""
    return F.regexp_replace(F.substring_index("msg", "\n", 1), "[0-9]+", "#")


def error_signatures(spark: SparkSession, root: str) -> DataFrame:
    """Errors grouped by the first line of their message, with each number in it replaced by ``#``.

    Counts records and services and gives the first and last time and the first full
    message.  Errors are combined per signature and service first, so a signature that
    floods the logs is one row per service and task before it is shuffled.
    """
    first = F.min(F.struct("event_time", *POSITION, "msg"))
    per_service = (_errors(spark, root).groupBy(_signature().alias("signature"), "service")
                   .agg(F.count(F.lit(1)).alias("n"), first.alias("first"), F.max("event_time").alias("last")))
    return (per_service.groupBy("signature")
            .agg(F.sum("n").alias("records"), F.count(F.lit(1)).alias("services"), F.min("first").alias("first"),
                 F.max("last").alias("last_seen"))
            .select("signature", "records", "services", F.col("first.event_time").alias("first_seen"), "last_seen",
                    F.col("first.msg").alias("example")))


def error_burst_alerts(spark: SparkSession, root: str, factor: float = 3, min_errors: int = 5,
                       counted: DataFrame | None = None) -> DataFrame:
    """Errors per service and 10 minutes beside those of the hour before, with an alert where they leap.

    An alert needs ``min_errors`` and more than ``factor`` times the hour's average per window.
    A job that has already counted the errors, by ``service``, ``window_start`` and perhaps more,
    passes these rows as ``counted``, with their number ``n``; the log is then not read again.
    """
    if counted is None:
        start = utc_floor("event_time", WINDOW_MINUTES * 60_000_000)
        counts = _errors(spark, root).groupBy("service", start.alias("window_start")).agg(F.count(F.lit(1)).alias("errors"))
    else:
        counts = counted.groupBy("service", "window_start").agg(F.sum("n").alias("errors"))
    hour_before = (Window.partitionBy("service").orderBy(F.unix_seconds("window_start"))
                   .rangeBetween(-HOUR_SECONDS, -1))
    windows = HOUR_SECONDS // (WINDOW_MINUTES * 60)
    return (counts.withColumn("previous_hour", F.coalesce(F.sum("errors").over(hour_before), F.lit(0)))
            .withColumn("is_alert", (F.col("errors") >= min_errors)
                        & (F.col("errors") * windows > F.lit(factor) * F.col("previous_hour"))))


def incident_report(spark: SparkSession, root: str) -> DataFrame:
    """Incidents: unbroken runs of windows in which some service has an alert, with what went wrong in them.

    An incident's errors are those of the services that had an alert in it, from its first window to its
    last.  Returns their number, the first of them, and the service and signature with the most.
    """
    step = WINDOW_MINUTES * 60
    # Alerts and incidents both come from these counts, so the log is read once.
    counts = materialize(_errors(spark, root).groupBy(utc_floor("event_time", step * 1_000_000).alias("window_start"), "service",
                                                      _signature().alias("signature"))
                         .agg(F.count("*").alias("n"), F.min("event_time").alias("first")))
    alerts = materialize(error_burst_alerts(spark, root, counted=counts).where("is_alert").select("service", "window_start"))
    windows = alerts.select("window_start", F.unix_seconds("window_start").alias("at")).distinct()
    follows = windows.select((F.col("at") + step).alias("at"), F.lit(True).alias("follows"))
    begins = windows.join(follows, "at", "left").withColumn("begins", F.when(F.col("follows").isNull(), F.col("at")))
    # An incident is named by its first window, which later ones take from the windows before them.
    numbered = materialize(ordered_prefix(begins, ["at"], "begins", "begun", blocks=int(spark.conf.get("spark.sql.shuffle.partitions")))
                           .select("window_start", F.coalesce("begins", "begun").alias("incident")))
    spans = numbered.groupBy("incident").agg(F.min("window_start").alias("started_at"),
                                             (F.max("window_start") + F.expr(f"interval {step} seconds")).alias("ended_at"))
    hit = alerts.join(numbered, "window_start").select("incident", "service").distinct()
    # Every window between start and end has an alert of some service, so the incident of an error follows from its window.
    errors = materialize(counts.join(numbered, "window_start").join(hit, ["incident", "service"])
                         .groupBy("incident", "service", "signature").agg(F.sum("n").alias("n"), F.min("first").alias("first")))

    def most(column: str) -> DataFrame:
        return errors.groupBy("incident", column).agg(F.sum("n").alias("n")).groupBy("incident").agg(
            F.min(F.struct((-F.col("n")).alias("n"), column)).alias(f"top_{column}"))

    totals = errors.groupBy("incident").agg(F.count_distinct("service").alias("services"), F.sum("n").alias("errors"),
                                            F.min("first").alias("first_error_at"))
    return spans.join(totals, "incident").join(most("service"), "incident").join(most("signature"), "incident").select(
        "started_at", "ended_at", "services", "errors", "first_error_at", F.col("top_service.service").alias("top_service"),
        F.col("top_signature.signature").alias("top_signature"), (-F.col("top_signature.n")).alias("signature_errors"))


def operation_latency(spark: SparkSession, root: str, accuracy: int = 1000) -> DataFrame:
    """How long operations take, from the durations (``123ms``) in log messages, per service, operation and day.

    An operation is a message with its numbers replaced.  Quantiles come from a mergeable sketch with a
    rank error of 1/``accuracy``; days are those of Asia/Shanghai.
    """
    line = F.substring_index("msg", "\n", 1)
    found = F.regexp_extract_all(line, F.lit(r"(?<![0-9])(?<!\.)([0-9]+)ms(?![\p{L}\p{Nd}])"), F.lit(1))
    each = (structured_log_table(spark, root).where("readable")
            .select("service", _signature().alias("operation"), local_day("event_time", "Asia/Shanghai").cast("string").alias("day"),
                    F.explode(found).alias("text"))
            .select("service", "operation", "day", F.col("text").try_cast("long").alias("ms")).where("ms is not null"))
    ranks = F.percentile_approx("ms", [0.5, 0.95, 0.99], accuracy)
    return (each.groupBy("service", "operation", "day").agg(F.count("*").alias("durations"), F.max("ms").alias("max_ms"), ranks.alias("_q"))
            .select("service", "operation", "day", "durations", "max_ms",
                    *(F.get("_q", i).alias(name) for i, name in enumerate(("p50_ms", "p95_ms", "p99_ms")))))

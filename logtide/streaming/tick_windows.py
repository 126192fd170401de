"""Streaming keyed tumbling windows over landed tick files.

Spark keeps the greatest event time (its watermark), the open windows and the progress of
every stream in its own checkpoint, and its file sink commits results exactly once.  This
module only says when a line is late and when a window closes:

* A window closes when the watermark reaches its last millisecond.  ``closes`` carries
  that moment into the stateful step, in place of the lines' own times.
* A line is late when its window had closed before it arrived.  Spark's watermark covers the
  files of earlier triggers; within a file, each line is judged against the lines before it.

With one file per trigger, the default, the stream therefore drops exactly the lines that the batch
jobs in ``plans.ticks`` drop.  Files that share a trigger do not judge each other's lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from logtide.functions.ticks import tick_key_int
from logtide.operators.lateness import is_late, window_end
from logtide.operators.windows import route_outputs, tag_sizes
from logtide.plans.ticks import parse_lines
from logtide.sources.landed import landed_lines_stream

SIZES = {"sums": [60, 20], "concat": [10], "totals": [30]}
ENTRY = "modified timestamp, path string, line_no long, raw string"


def _earlier_in_file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``earlier_ms``: the greatest time among the lines before each one in its file, which arrive in order."""
    lowest, path, carried = np.iinfo(np.int64).min, None, np.iinfo(np.int64).min
    for batch in batches:
        if not batch.num_rows:
            continue
        paths = batch["path"].to_pandas()
        ms = pd.Series(batch["ms"].fill_null(lowest).to_numpy(zero_copy_only=False))
        run = (paths != paths.shift()).cumsum()
        earlier = ms.groupby(run).cummax().groupby(run).shift(fill_value=lowest)
        if paths.iloc[0] == path:
            earlier[run == 1] = np.maximum(earlier[run == 1], carried)
        path, carried = paths.iloc[-1], max(earlier.iloc[-1], ms.iloc[-1])
        yield batch.append_column("earlier_ms", pa.array(earlier, mask=earlier == lowest))


def _parsed(spark: SparkSession, input_folder: str, kind: str, max_files_per_trigger: int) -> DataFrame:
    lines = parse_lines(landed_lines_stream(spark, input_folder, max_files_per_trigger))
    if kind != "totals":
        return lines
    # Totals group integer keys; other valid lines move the watermark, but are set aside with their own reason.
    bad = F.when(tick_key_int("key").isNull() & F.col("reason").isNull(), F.lit("bad_key"))
    return lines.withColumn("reason", F.coalesce("reason", bad))


def _on_time(lines: DataFrame, kind: str, delay_ms: int) -> DataFrame:
    """Lines with the windows that hold them, less those that came after their window closed within the same file."""
    valid = lines.where(F.col("ms").isNotNull())
    schema = T.StructType([*valid.schema.fields, T.StructField("earlier_ms", T.LongType())])
    clocked = (valid.mapInArrow(_earlier_in_file, schema).withColumn("clock", F.timestamp_millis("ms"))
               .withWatermark("clock", f"{int(delay_ms)} milliseconds"))
    size = F.col("size_s").cast("long") * 1000
    before = F.greatest(F.coalesce("earlier_ms", F.lit(0)), F.lit(0)) - int(delay_ms)
    # The closing time is judged by the watermark of the clock that it comes from.
    closes = F.timestamp_millis(window_end("ms", size) - 1).alias("closes", metadata=clocked.schema["clock"].metadata)
    return (tag_sizes(clocked, SIZES[kind]).where(~is_late("ms", size, before) & F.col("reason").isNull())
            .select("size_s", "key", "ms", "raw", "modified", "path", "line_no", closes))


class _Fold(StatefulProcessor):
    """Holds the lines of one key and window, and joins them in order of arrival when the window closes."""

    def init(self, handle) -> None:
        self.handle, self.lines = handle, handle.getListState("lines", ENTRY)

    def handleInputRows(self, key, rows, timerValues):
        for part in rows:
            self.lines.appendList(list(part[["modified", "path", "line_no", "raw"]].itertuples(index=False, name=None)))
            self.handle.registerTimer(int(part["closes"].iloc[0].timestamp() * 1000))
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        lines = sorted(tuple(line) for line in self.lines.get())
        yield pd.DataFrame({"key": [key[0]], "closes_ms": [key[1]], "result": ["Start:" + "".join(f" - {line[3]}" for line in lines)]})
        self.lines.clear()


def _windows(on_time: DataFrame, kind: str) -> DataFrame:
    """One row for each window that has closed: ``size_s, key, closes`` and what it holds."""
    if kind == "concat":
        keyed = on_time.withColumn("closes_ms", F.unix_millis("closes"))
        return keyed.groupBy("key", "closes_ms").transformWithStateInPandas(
            _Fold(), "key string, closes_ms long, result string", "append", "eventTime")
    return on_time.groupBy("size_s", "key", "closes").agg(F.sum("ms").alias("total"))


def _results(windows: DataFrame, kind: str) -> DataFrame:
    """Shape windows as the batch jobs do."""
    closes = F.col("closes_ms") if kind == "concat" else F.unix_millis("closes")
    size = F.lit(SIZES[kind][0]) if kind != "sums" else F.col("size_s")
    span = [(closes + 1 - size.cast("long") * 1000).alias("window_start_ms"), (closes + 1).alias("window_end_ms")]
    if kind == "sums":
        return windows.select("size_s", "key", *span, "total")
    if kind == "concat":
        return windows.select("key", *span, "result")
    return route_outputs(windows.select("key", tick_key_int("key").alias("key_int"), *span, "total"))


def _text_lines(results: DataFrame, kind: str) -> DataFrame:
    """Results as text, one line each, and the folder that takes them."""
    if kind == "sums":
        return results.select(F.concat(F.lit("size_s="), F.col("size_s").cast("string")).alias("target"),
                              F.format_string("(%s,%d)", "key", "total").alias("value"))
    if kind == "concat":
        return results.select(F.lit("result").alias("target"), F.col("result").alias("value"))
    return results.select(F.col("channel").alias("target"), F.col("payload").alias("value"))


@contextmanager
def _settings(spark: SparkSession) -> Iterator[None]:
    """What a stream started inside keeps: judge late lines by the latest watermark, and hold state in RocksDB."""
    wanted = {"spark.sql.streaming.statefulOperator.allowMultiple": "false",
              "spark.sql.streaming.stateStore.providerClass":
                  "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}
    before = {name: spark.conf.get(name) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def _start(rows: DataFrame, fmt: str, output: str, checkpoint: str, available_now: bool, trigger_seconds: int) -> StreamingQuery:
    writer = rows.writeStream.format(fmt).option("path", output).option("checkpointLocation", checkpoint)
    if fmt == "text":
        writer = writer.partitionBy("target")
    pace = {"availableNow": True} if available_now else {"processingTime": f"{int(trigger_seconds)} seconds"}
    return writer.trigger(**pace).start()


def start_tick_windows(spark: SparkSession, input_folder: str, output: str, checkpoint: str, kind: str = "sums", *,
                       text: bool = False, delay_ms: int = 0, max_files_per_trigger: int = 1,
                       available_now: bool = False, trigger_seconds: int = 5) -> StreamingQuery:
    """Stream landed tick files, oldest first, into keyed windows, each stored once when it closes.

    ``kind`` is ``sums`` (60 s and 20 s sums), ``concat`` (10 s ordered folds) or ``totals`` (30 s
    totals to main and side outputs).  ``output`` becomes a Parquet table in the batch jobs' schema,
    or text files with one line for each result.  ``open_tick_windows`` reads the windows that have not
    closed yet.  More files per trigger are faster, and may keep lines that a later line of another file
    of the same trigger would have made late.
    """
    if kind not in SIZES:
        raise ValueError(f"kind must be one of {sorted(SIZES)}")
    lines = _parsed(spark, input_folder, kind, max_files_per_trigger)
    results = _results(_windows(_on_time(lines, kind, delay_ms), kind), kind)
    with _settings(spark):
        return _start(_text_lines(results, kind) if text else results, "text" if text else "parquet", output, checkpoint,
                      available_now, trigger_seconds)


def start_tick_quarantine(spark: SparkSession, input_folder: str, output: str, checkpoint: str, kind: str = "sums", *,
                          max_files_per_trigger: int = 100, available_now: bool = False,
                          trigger_seconds: int = 5) -> StreamingQuery:
    """Stream the lines that ``start_tick_windows`` cannot use into a Parquet table, each with the first reason."""
    lines = _parsed(spark, input_folder, kind, max_files_per_trigger)
    bad = lines.where(F.col("reason").isNotNull()).select("path", "line_no", "line", "reason")
    return _start(bad, "parquet", output, checkpoint, available_now, trigger_seconds)


def open_tick_windows(spark: SparkSession, checkpoint: str, kind: str = "sums") -> DataFrame:
    """Windows still open after the last finished trigger, in the batch jobs' schema, read from the stream's state.

    They go on growing if more files arrive.
    """
    state = spark.read.format("statestore")
    if kind != "concat":
        return _results(state.load(checkpoint).select("key.*", F.col("value.sum").alias("total")), kind)
    lines = state.option("stateVarName", "lines").load(checkpoint).select("key.*", "list_element.*")
    ordered = F.array_sort(F.collect_list(F.struct("modified", "path", "line_no", "raw")))
    body = F.array_join(F.transform(ordered, lambda line: F.concat(F.lit(" - "), line["raw"])), "")
    return _results(lines.groupBy("key", "closes_ms").agg(F.concat(F.lit("Start:"), body).alias("result")), kind)

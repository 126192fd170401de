"""Landed text files as tick lines: (path, line_no, modified, line).

The arrival order is (modified, path, line_no).  Line terminators are \\n; a
trailing \\r stays in the line so that validation can reject it.

A batch splits large files into byte ranges, which many tasks read at once.  Each
task numbers the lines of its ranges, and a running total of the lines in a file's
earlier ranges turns that into line numbers.  A stream reads each file whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _explode_lines(files: DataFrame) -> DataFrame:
    body = F.col("value")
    # A final newline ends the last line; it does not start an empty one.
    trimmed = F.when(body.endswith("\n"), F.expr("substring(value, 1, length(value) - 1)")).otherwise(body)
    return (files
            .select(F.col("_metadata.file_path").alias("path"),
                    F.col("_metadata.file_modification_time").alias("modified"),
                    F.posexplode(F.split(trimmed, "\n", -1)).alias("pos", "line"),
                    body.alias("_body"))
            .where(F.length("_body") > 0)
            .select("path", (F.col("pos") + 1).cast("long").alias("line_no"), "modified", "line"))


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the lines of each (path, range) from 1; the lines of a range arrive together and in order."""
    now, count = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        names = batch["path"].dictionary_encode()
        file, begin = names.indices.to_numpy(), batch["range"].to_numpy()
        first = np.flatnonzero(np.append(True, (file[1:] != file[:-1]) | (begin[1:] != begin[:-1])))
        numbers = np.arange(1, batch.num_rows + 1) - np.repeat(first, np.diff(np.append(first, batch.num_rows)))
        if (batch["path"][0].as_py(), int(begin[0])) == now:
            numbers[:first[1] if len(first) > 1 else None] += count
        now, count = (batch["path"][-1].as_py(), int(begin[-1])), int(numbers[-1])
        yield batch.append_column("line_no", pa.array(numbers, pa.int64()))


def landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read every landed file under ``folder`` as tick lines (batch)."""
    lines = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("range"),
        F.col("_metadata.file_modification_time").alias("modified"), F.col("value").alias("line"))
    earlier = Window.partitionBy("path").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = lines.groupBy("path", "range").count().select(
        "path", "range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    numbered = lines.mapInArrow(_numbered, "path string, range long, modified timestamp, line string, line_no long")
    return numbered.join(ranges, ["path", "range"]).select("path", (F.col("before") + F.col("line_no")).alias("line_no"), "modified", "line")


def landed_lines_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 1,
                        max_file_age: str = "365000d") -> DataFrame:
    """Stream landed files as tick lines, oldest modification time first.

    Subfolders are read too.  The source skips files that are more than
    ``max_file_age`` older than the newest one; by default none is that old.
    """
    files = (spark.readStream
             .option("maxFilesPerTrigger", str(max_files_per_trigger))
             .option("latestFirst", "false")
             .option("maxFileAge", max_file_age)
             .text(folder, wholetext=True, recursiveFileLookup=True))
    return _explode_lines(files)

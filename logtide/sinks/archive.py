"""Daily text archives: folders per local day, one file per day, hour and part."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.operators.records import POSITION, distinct_records
from logtide.sources.tables import path_exists

PART = ["day", "hour", "part"]


def _runs(spark: SparkSession, places: str, file: str = "") -> set[str]:
    """Folders of archive runs, or only those that hold ``file``."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{places}/run=*{file and '/' + file}")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return {(s.getPath().getParent() if file else s.getPath()).getName() for s in found}


def _write_run(lines: DataFrame, root: str, run: str, by: Sequence[str]) -> None:
    """Write the text of a run's parts that are not there yet, then mark the run as done."""
    spark, folder = lines.sparkSession, f"{root}/_places/{run}"
    places = _places(spark, root, [run])
    there = [p for p in places.select(*by).distinct().collect()
             if path_exists(spark, "/".join([root, *(f"{c}={p[c]}" for c in by)]))]
    if there:
        places = places.join(F.broadcast(spark.createDataFrame(there, places.select(*by).schema)), list(by), "left_anti")
    # One task writes each part as one file, in the order of the records.
    (distinct_records(lines).join(places, POSITION).repartition(*by)
     .sortWithinPartitions(*by, "timestamp", "partition", "offset")
     .select(*by, F.col("line").alias("value"))
     .write.mode("append").partitionBy(*by).text(root))
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/_done")
    marker.getFileSystem(spark._jsc.hadoopConfiguration()).create(marker, False).close()


def _places(spark: SparkSession, root: str, runs: Iterable[str]) -> DataFrame:
    """The records that runs have listed, with their parts."""
    listed = spark.read.option("basePath", f"{root}/_places").parquet(*(f"{root}/_places/{run}" for run in sorted(runs)))
    return listed.withColumn("day", F.col("day").cast("string")).drop("run")


def append_archive(lines: DataFrame, root: str, place: Callable[[DataFrame], DataFrame], day: Column,
                   by: Sequence[str] = PART) -> None:
    """Add lines to the text files ``root/day=<day>/.../part=<p>/``, each record once.

    ``lines`` are (topic, partition, offset, timestamp, line), ``day`` is their archive day, and ``place``
    gives such lines the columns ``by``, from ``day`` to ``part`` (see ``plans.delivery.archive_places``).
    Records archived before are left out; new ones of an archived day and hour become further parts.

    Each run lists its records under ``root/_places`` before it writes their text, by day, so that later runs
    read only the lists of the days that they touch.  A run that stops in between is completed by the
    next one, given the same lines.
    """
    spark, root, above = lines.sparkSession, root.rstrip("/"), list(by[:-1])
    # A list without _SUCCESS was never complete, and no text was written from it.
    listed = _runs(spark, f"{root}/_places", "_SUCCESS")
    for run in sorted(listed - _runs(spark, f"{root}/_places", "_done")):
        _write_run(lines, root, run, by)
    new, shift = lines, None
    if listed:
        days = [r[0] for r in lines.select(day.cast("string")).distinct().collect()]
        known = _places(spark, root, listed).where(F.col("day").isin(days))
        new = lines.join(known, POSITION, "left_anti")
        shift = known.groupBy(*above).agg((F.max("part") + 1).alias("_parts"))
    if new.isEmpty():
        return
    placed = place(new).select(*POSITION, *by)
    if shift is not None:
        placed = (placed.join(shift, above, "left")
                  .withColumn("part", F.col("part") + F.coalesce("_parts", F.lit(0))).drop("_parts"))
    run = f"run={uuid4()}"
    placed.write.partitionBy("day").parquet(f"{root}/_places/{run}")
    _write_run(lines, root, run, by)

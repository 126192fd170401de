"""Keyed rows in Parquet files: put by key, read the latest version, merge old versions away.

Every put adds one folder ``runs=<n>-<n>`` with the rows that are new or changed.  A merge
writes the latest versions of several runs as ``runs=<first>-<last>``, which readers then
use instead.  ``merge_recent`` merges after every ``FANOUT`` runs, again after ``FANOUT``
squared, and so on: a row is rewritten a logarithmic number of times, and few folders are
live.  Nothing is ever replaced or deleted; ``superseded`` lists the folders that may go.

Files carry Parquet's own Bloom filters on the column that tells most rows apart.  Looking
up the keys of a small put reads the footers and filters of the live files, and rows only
from those that may hold one of its keys.

A folder counts once Spark has marked it complete, so a crashed write is never read.  One
writer at a time may put rows; a merge may run beside it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A put with more different keys than this compares all stored rows of the partitions that it touches.
LOOKUP_KEYS = 10_000
FANOUT = 16
RUN = "_run"


@dataclass(frozen=True)
class VersionedTable:
    """Rows of ``schema`` (DDL) under ``root``; ``key`` columns are never null, ``search_by`` is a text column among them."""

    root: str
    schema: str
    key: tuple[str, ...]
    search_by: str
    partition_by: tuple[str, ...] = ()

    def _folder(self, first: int, last: int) -> str:
        return f"{self.root.rstrip('/')}/runs={first:012d}-{last:012d}"

    def _runs(self, spark: SparkSession) -> tuple[list[tuple[int, int]], list[tuple[int, int]], int]:
        """Runs that readers use, runs within those, and the last number given to any run."""
        place = spark._jvm.org.apache.hadoop.fs.Path(self._folder(0, 0)).getParent().suffix("/runs=*")
        fs = place.getFileSystem(spark._jsc.hadoopConfiguration())
        names = [status.getPath().getName() for status in fs.globStatus(place) or []]
        runs = [tuple(map(int, name.removeprefix("runs=").split("-"))) for name in names]
        live, within, end = [], [], -1
        for first, last in sorted(runs, key=lambda run: (run[0], -run[1])):
            if last <= end:
                within.append((first, last))
            elif fs.exists(spark._jvm.org.apache.hadoop.fs.Path(f"{self._folder(first, last)}/_SUCCESS")):
                live.append((first, last))
                end = last
        return live, within, max((last for _, last in runs), default=0)

    def _versions(self, spark: SparkSession, runs: list[tuple[int, int]]) -> DataFrame:
        schema = T.StructType.fromDDL(f"{self.schema}, {RUN} long")
        if not runs:
            return spark.createDataFrame([], schema)
        stored = spark.read.schema(schema).option("basePath", self.root).parquet(*(self._folder(*run) for run in runs))
        return stored.select(schema.names)

    def _latest(self, versions: DataFrame) -> DataFrame:
        rest = [c for c in versions.columns if c not in self.key]
        newest = versions.groupBy(*self.key).agg(F.max_by(F.struct(*rest), RUN).alias("_row"))
        return newest.select(*(F.col(c if c in self.key else f"_row.{c}").alias(c) for c in versions.columns))

    def _write(self, rows: DataFrame, first: int, last: int) -> None:
        bloom = "parquet.bloom.filter"
        (rows.write.partitionBy(*self.partition_by).option(f"{bloom}.enabled#{self.search_by}", "true")
         .option(f"{bloom}.adaptive.enabled", "true").option(f"{bloom}.fpp#{self.search_by}", "0.00001")
         .option(f"{bloom}.max.bytes", str(8 << 20)).parquet(self._folder(first, last)))

    def _may_match(self, stored: DataFrame, batch: DataFrame, most: int) -> DataFrame:
        """Stored rows whose key may be in the batch: all of them where the batch has more than ``most`` keys."""
        keys = [r[0] for r in batch.select(F.hex(self.search_by)).distinct().limit(most + 1).collect()]
        if len(keys) > most:
            return stored
        return stored.where(f"{self.search_by} in ({', '.join(f'cast(X{k!r} as string)' for k in keys)})" if keys else "false")

    def read(self, spark: SparkSession) -> DataFrame:
        """The latest version of every row."""
        return self._latest(self._versions(spark, self._runs(spark)[0])).drop(RUN)

    def put(self, rows: DataFrame, *, lookup_keys: int = LOOKUP_KEYS) -> int:
        """Store rows by key and return how many were new or changed.

        Of rows that share a key one is kept.  A row stored with the same content is skipped, so a put
        that is repeated after a failure adds nothing.
        """
        spark, key = rows.sparkSession, list(self.key)
        live, _, last = self._runs(spark)
        batch = rows.dropDuplicates(key)
        if live:
            content = F.sha2(F.to_json(F.struct(*(c for c in rows.columns if c not in key))), 256).alias("_content")
            touched = self._may_match(self._versions(spark, live), rows, lookup_keys).join(rows.select(*key), key, "left_semi")
            same = self._latest(touched).select(*key, content)
            batch = batch.select("*", content).join(same, [*key, "_content"], "left_anti").drop("_content")
        self._write(batch.withColumn(RUN, F.lit(last + 1).cast("long")), last + 1, last + 1)
        return self._versions(spark, [(last + 1, last + 1)]).count()

    def merge(self, spark: SparkSession, first: int = 1, last: int | None = None) -> bool:
        """Write the latest versions of the runs ``first`` to ``last`` (all, unless given) as one run.

        Readers see the same rows as before.  Returns whether there was more than one run to merge.
        """
        runs = [run for run in self._runs(spark)[0] if first <= run[0] and (last is None or run[1] <= last)]
        if len(runs) < 2:
            return False
        # Ranges of keys spread a hot partition over all tasks, and narrow what a file may hold.
        rows = self._latest(self._versions(spark, runs)).repartitionByRange(*self.partition_by, self.search_by)
        self._write(rows.sortWithinPartitions(*self.partition_by, self.search_by), runs[0][0], runs[-1][1])
        return True

    def merge_recent(self, spark: SparkSession, fanout: int = FANOUT) -> None:
        """After a put: merge the latest ``fanout`` runs whose number is full, or as many merged ones."""
        live, _, last = self._runs(spark)
        spans = [fanout]
        while spans[-1] * fanout <= last:
            spans.append(spans[-1] * fanout)
        for span in reversed(spans):
            end = last - last % span
            if sum(end - span < first and run_end <= end for first, run_end in live) > 1:
                self.merge(spark, end - span + 1, end)
                return

    def superseded(self, spark: SparkSession) -> list[str]:
        """Folders that a merged run has replaced; remove them once no reader that began earlier is left."""
        return [self._folder(*run) for run in self._runs(spark)[1]]

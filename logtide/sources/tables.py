"""Stored tables, one Parquet dataset per name under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``.  Filters and projections applied later
    are pushed into the Parquet scan by the optimizer."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in the file system it names, as Spark itself sees it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)

"""Hadoop sequence files of (IntWritable, Text) pairs.

PySpark writes sequence files through the RDD API; the pairs cross into
Python only at this boundary.  Compression is block-level with the codec
given by class name (for example org.apache.hadoop.io.compress.DefaultCodec,
or an LZO codec where one is installed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OUTPUT_FORMAT = "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat"
INT_WRITABLE = "org.apache.hadoop.io.IntWritable"
TEXT = "org.apache.hadoop.io.Text"


def write_sequence_file(df: DataFrame, path: str, codec: str = "org.apache.hadoop.io.compress.DefaultCodec",
                        key: str = "k", value: str = "line") -> None:
    """Write (key, value) pairs as block-compressed sequence files under ``path``."""
    conf = {
        "mapreduce.output.fileoutputformat.compress": "true",
        "mapreduce.output.fileoutputformat.compress.codec": codec,
        "mapreduce.output.fileoutputformat.compress.type": "BLOCK",
    }
    pairs = df.select(key, value).rdd.map(lambda r: (r[0], r[1]))
    pairs.saveAsNewAPIHadoopFile(path, OUTPUT_FORMAT, keyClass=INT_WRITABLE, valueClass=TEXT, conf=conf)


def read_sequence_file(spark: SparkSession, path: str) -> DataFrame:
    """Read (IntWritable, Text) sequence files back as (k, line)."""
    rdd = spark.sparkContext.sequenceFile(path, INT_WRITABLE, TEXT)
    return rdd.toDF("k int, line string")


def round_trip_differences(df: DataFrame, path: str, key: str = "k", value: str = "line") -> DataFrame:
    """Pairs written but not read back, or read back but not written (with multiplicity).

    An empty result means the files at ``path`` hold exactly the pairs of ``df``.
    """
    written = df.select(df[key].cast("int").alias("k"), df[value].alias("line"))
    read = read_sequence_file(df.sparkSession, path)
    missing = written.exceptAll(read).withColumn("side", F.lit("missing"))
    extra = read.exceptAll(written).withColumn("side", F.lit("unexpected"))
    return missing.unionByName(extra)

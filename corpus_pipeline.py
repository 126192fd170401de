"""From raw documents to a training mix, in five stages.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` has the columns of the
documents table and ``sf_dir`` holds the labels and the benchmark, and returns what the
next stage reads.  ``run`` stores every stage's result as Parquet before the next one starts.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm import decontaminate, mixing, quality, secrets, simhash
from logtide.session import checkpoint_dir
from logtide.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the labelled ones among them."""
    weights = quality.train(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality.score(F.col("text"), weights) >= quality.ACCEPT)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of texts whose SimHash fingerprints are linked."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no test item of the benchmark."""
    return decontaminate.clean_documents(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mark."""
    return secrets.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the mix, with ``taken``: how many of their words it takes, repeats counted."""
    return mixing.mix(docs).where("taken > 0")


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_copies),
    ("secrets", redact_secrets),
    ("mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; their results stay in a new folder under ``spark.checkpoint.dir``."""
    folder, docs = f"{checkpoint_dir(spark)}/corpus-{uuid4()}", read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

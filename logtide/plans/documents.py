"""Jobs over stored search-index documents (index_name, doc_type, doc_id, source, indexed_at).

A document body is ``{"data": "<log line>"}``; older or foreign writers left
other shapes, which ``unwrap_documents`` classifies.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtide.functions.documents import document_data, document_shape
from logtide.sources.tables import read_table

DEFAULT_INDEX = "app-json-2026.03.04"
DEFAULT_TYPE = "log"
#: How soon repeats of a word saturate, and how much long documents are discounted.
BM25_K1, BM25_B = 1.2, 0.75


def _docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "index_docs")


def _selected(spark: SparkSession, root: str, index_name: str, doc_type: str) -> DataFrame:
    # Equality filters on both columns reach the Parquet scan as pushed filters.
    return _docs(spark, root).where((F.col("index_name") == index_name) & (F.col("doc_type") == doc_type))


def scan_documents(spark: SparkSession, root: str, index_name: str = DEFAULT_INDEX,
                   doc_type: str = DEFAULT_TYPE) -> DataFrame:
    """Match-all scan of one index and type: every document's id and verbatim source."""
    return _selected(spark, root, index_name, doc_type).select("doc_id", "source")


def scan_index_first_1000(spark: SparkSession, root: str, index_name: str = DEFAULT_INDEX,
                          doc_type: str = DEFAULT_TYPE, n: int = 1000) -> DataFrame:
    """The ``n`` documents of one index and type with the smallest ids (binary order)."""
    return scan_documents(spark, root, index_name, doc_type).orderBy("doc_id").limit(int(n))


def top_documents(spark: SparkSession, root: str, index_name: str = DEFAULT_INDEX,
                  doc_type: str = DEFAULT_TYPE, n: int = 1000) -> DataFrame:
    """The ``n`` documents with the greatest ``data`` (nulls last, ties by id).

    Planned as TakeOrderedAndProject: each task keeps its own top n.
    """
    docs = _selected(spark, root, index_name, doc_type).select("doc_id", document_data("source").alias("data"),
                                                               "source")
    return docs.orderBy(F.desc_nulls_last("data"), F.asc("doc_id")).limit(int(n))


def top_documents_per_index(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The ``n`` documents with the greatest ``data`` of every index and type, numbered from 1 by ``place``.

    One pass over the index: each task keeps its own top ``n`` of a group before anything is shuffled.
    """
    docs = _docs(spark, root).select("index_name", "doc_type", "doc_id", document_data("source").alias("data"))
    order = Window.partitionBy("index_name", "doc_type").orderBy(F.desc_nulls_last("data"), F.asc("doc_id"))
    return docs.withColumn("place", F.row_number().over(order)).where(F.col("place") <= int(n))


def unwrap_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its recovered line (``data``) and body ``shape``."""
    return _docs(spark, root).select("doc_id", "index_name", "doc_type", document_data("source").alias("data"),
                                     document_shape("source").alias("shape"))


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Lines indexed more than once into the same index and type.

    Per (index_name, doc_type, data): copies, the id of the earliest copy
    (ties: smallest id) and the first and last indexing times.  All
    aggregates combine map-side, so a line repeated many times is cheap.
    """
    docs = (_docs(spark, root)
            .select("index_name", "doc_type", document_data("source").alias("data"), "doc_id", "indexed_at")
            .where(F.col("data").isNotNull()))
    first = F.min(F.struct("indexed_at", "doc_id"))
    return (docs.groupBy("index_name", "doc_type", "data")
            .agg(F.count(F.lit(1)).alias("copies"), first.alias("_first"),
                 F.max("indexed_at").alias("last_at"))
            .where(F.col("copies") >= 2)
            .select("index_name", "doc_type", "data", "copies", F.col("_first.doc_id").alias("first_doc_id"),
                    F.col("_first.indexed_at").alias("first_at"), "last_at"))


def document_counts_per_index(spark: SparkSession, root: str) -> DataFrame:
    """Inventory per index and type: documents, source bytes, first and last indexing time."""
    return (_docs(spark, root)
            .groupBy("index_name", "doc_type")
            .agg(F.count(F.lit(1)).alias("docs"), F.sum(F.octet_length("source")).cast("long").alias("source_bytes"),
                 F.min("indexed_at").alias("first_at"), F.max("indexed_at").alias("last_at")))


def search_documents(spark: SparkSession, root: str, query: str = "payment timeout") -> DataFrame:
    """Full-text search over the stored log lines: documents holding a word of ``query``, with their BM25 score.

    Words are runs of letters and digits, compared in lower case.  Document counts and
    the mean length come from one aggregate over the whole index; scoring is then a
    plain filter over it, with no shuffle and no cap on the number of documents.
    """
    def words_of(text: F.Column) -> F.Column:
        return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), F.lit(0)), F.lower)

    terms = spark.range(1).select(F.array_sort(F.array_distinct(words_of(F.lit(query))))).first()[0]
    docs = _docs(spark, root).select("doc_id", "index_name", "doc_type", document_data("source").alias("data")).where(
        F.col("data").isNotNull())
    counted = docs.withColumn("_words", words_of(F.col("data"))).select(
        *docs.columns, F.size("_words").alias("_length"),
        F.transform(F.lit(terms).cast("array<string>"), lambda t: F.size(F.filter("_words", lambda w: w == t))).alias("_tf"))
    stats = counted.agg(F.count(F.lit(1)), F.avg("_length"), *(F.count_if(F.col("_tf")[i] > 0) for i in range(len(terms)))).first()
    total, mean, holding = stats[0], stats[1] or 1.0, stats[2:]
    score = F.lit(0.0)
    for i, df in enumerate(holding):
        tf = F.col("_tf")[i]
        rarity = math.log(1 + (total - df + 0.5) / (df + 0.5))
        score += rarity * (BM25_K1 + 1) * tf / (tf + BM25_K1 * (1 - BM25_B + BM25_B * F.col("_length") / mean))
    return counted.where(F.exists("_tf", lambda n: n > 0)).select(*docs.columns, score.alias("score"))


# Expected results as DuckDB SQL (over a view named index_docs) stating the results above.

# data: the member "data" when it is a JSON string, else null.
_DATA_SQL = "CASE WHEN json_type(source, '$.data') = 'VARCHAR' THEN json_extract_string(source, '$.data') END"

SCAN_DOCUMENTS_SQL = """
SELECT doc_id, source FROM index_docs WHERE index_name = 'app-json-2026.03.04' AND doc_type = 'log'"""

SCAN_INDEX_FIRST_1000_SQL = SCAN_DOCUMENTS_SQL + " ORDER BY doc_id LIMIT 1000"

TOP_DOCUMENTS_SQL = f"""
SELECT doc_id, {_DATA_SQL} AS data, source FROM index_docs
WHERE index_name = 'app-json-2026.03.04' AND doc_type = 'log'
ORDER BY data DESC NULLS LAST, doc_id LIMIT 1000"""

TOP_DOCUMENTS_PER_INDEX_SQL = f"""
SELECT index_name, doc_type, doc_id, data, row_number() OVER (
    PARTITION BY index_name, doc_type ORDER BY data DESC NULLS LAST, doc_id) AS place
FROM (SELECT *, {_DATA_SQL} AS data FROM index_docs) QUALIFY place <= 100"""

UNWRAP_DOCUMENTS_SQL = f"""
SELECT doc_id, index_name, doc_type, {_DATA_SQL} AS data,
       CASE WHEN json_type(source, '$.data') IS NULL THEN 'missing_data'
            WHEN json_type(source, '$.data') = 'NULL' THEN 'null_data'
            WHEN json_type(source, '$.data') = 'VARCHAR' AND len(json_keys(source)) = 1 THEN 'wrapped'
            WHEN json_type(source, '$.data') = 'VARCHAR' THEN 'extra_members'
            ELSE 'not_string' END AS shape
FROM index_docs"""

DUPLICATE_DOCUMENTS_SQL = f"""
WITH d AS (SELECT index_name, doc_type, {_DATA_SQL} AS data, doc_id, indexed_at FROM index_docs)
SELECT index_name, doc_type, data, count(*) AS copies, arg_min(doc_id, (indexed_at, doc_id)) AS first_doc_id,
       min(indexed_at) AS first_at, max(indexed_at) AS last_at
FROM d WHERE data IS NOT NULL GROUP BY index_name, doc_type, data HAVING count(*) >= 2"""

SEARCH_DOCUMENTS_SQL = rf"""
WITH d AS (
    SELECT doc_id, index_name, doc_type, data,
           list_transform(regexp_extract_all(data, '[\p{{L}}\p{{N}}]+'), lambda w: lower(w)) AS words
    FROM (SELECT *, {_DATA_SQL} AS data FROM index_docs) WHERE data IS NOT NULL
),
tf AS (
    SELECT d.*, q.word, len(list_filter(words, lambda w: w = q.word)) AS n
    FROM d CROSS JOIN (VALUES ('payment'), ('timeout')) q(word)
),
df AS (SELECT word, count(*) FILTER (WHERE n > 0) AS df FROM tf GROUP BY word),
index_size AS (SELECT count(*) AS n_docs, avg(len(words)) AS mean FROM d)
SELECT doc_id, index_name, doc_type, data,
       sum(ln(1 + (n_docs - df + 0.5) / (df + 0.5)) * 2.2 * n / (n + 1.2 * (0.25 + 0.75 * len(words) / mean))) AS score
FROM tf JOIN df USING (word) CROSS JOIN index_size WHERE n > 0 GROUP BY ALL"""

DOCUMENT_COUNTS_PER_INDEX_SQL = """
SELECT index_name, doc_type, count(*) AS docs, CAST(sum(strlen(source)) AS BIGINT) AS source_bytes,
       min(indexed_at) AS first_at, max(indexed_at) AS last_at
FROM index_docs GROUP BY index_name, doc_type"""

"""A search index as a table: documents partitioned by index and type, upserted by id.

With a search-engine connector on the classpath, pass its format name and
options (for example an id-mapping option set to ``doc_id``) and the same
rows are written through it; the engine then upserts by id itself.  Without
one, the index is a ``VersionedTable`` under ``index_root``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtide.sinks.versions import VersionedTable

PARTITIONS = ("index_name", "doc_type")


def index_table(index_root: str) -> VersionedTable:
    """The table that holds an index: merge it, or list the folders that may be removed."""
    return VersionedTable(index_root, "index_name string, doc_type string, doc_id string, data string, source string",
                          (*PARTITIONS, "doc_id"), "doc_id", PARTITIONS)


def read_index(spark: SparkSession, index_root: str) -> DataFrame:
    """The latest version of every document (index_name, doc_type, doc_id, data, source)."""
    return index_table(index_root).read(spark)


def upsert_documents(docs: DataFrame, index_root: str, fmt: str | None = None,
                     options: dict | None = None) -> int:
    """Store documents by (index, type, doc_id); returns how many were new or changed.

    Documents repeated within the batch keep one copy; a document stored with the
    same content is skipped, so replaying a batch after a failure adds nothing.
    """
    if fmt:
        docs.dropDuplicates([*PARTITIONS, "doc_id"]).write.format(fmt).options(**(options or {})).mode("append").save()
        return -1
    table = index_table(index_root)
    written = table.put(docs.select("index_name", "doc_type", "doc_id", "data", "source"))
    table.merge_recent(docs.sparkSession)
    return written

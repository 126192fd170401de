"""Jobs over a wide-column table scanned raw: one row per cell version
(row_key, family, qualifier, cell_ts, value)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.functions.text import decode_utf8
from logtide.sources.tables import read_table

CELL = ["row_key", "family", "qualifier"]


def cells_current_view(spark: SparkSession, root: str) -> DataFrame:
    """The latest version of each cell as a reader sees it, decoded to a line.

    Latest means greatest cell_ts, ties broken by the greatest value bytes.
    ``versions`` counts the stored versions of the cell; a raw scan returns
    each stored version once, so rows are not deduplicated first.
    """
    cells = read_table(spark, root, "row_cells").select(*CELL, "cell_ts", "value")
    return (cells.groupBy(*CELL)
            .agg(F.max(F.struct("cell_ts", "value")).alias("_cur"), F.count(F.lit(1)).alias("versions"))
            .select(*CELL, F.col("_cur.cell_ts").alias("cell_ts"), F.col("_cur.value").alias("value"),
                    decode_utf8(F.col("_cur.value")).alias("line"), "versions"))


def cell_row_collisions(spark: SparkSession, root: str, family: str = "cf", qualifier: str = "data") -> DataFrame:
    """Row keys where lines written in the same millisecond collided.

    One row per row key with more than one distinct value; ``hidden`` lines
    are those a latest-version reader never sees.  Versions are counted per
    (row key, value) first, so the second aggregation sees one small row per
    distinct value; a raw scan returns each stored version once.
    """
    cells = (read_table(spark, root, "row_cells")
             .where((F.col("family") == family) & (F.col("qualifier") == qualifier))
             .select("row_key", "value"))
    per_value = cells.groupBy("row_key", "value").agg(F.count(F.lit(1)).alias("n"))
    return (per_value.groupBy("row_key")
            .agg(F.sum("n").cast("long").alias("versions"), F.count(F.lit(1)).alias("distinct_values"))
            .where(F.col("distinct_values") > 1)
            .withColumn("hidden", F.col("distinct_values") - 1))


# Expected results as DuckDB SQL (, over a view named row_cells) stating the result above.
CELL_ROW_COLLISIONS_SQL = """
WITH c AS (SELECT DISTINCT row_key, cell_ts, value FROM row_cells WHERE family = 'cf' AND qualifier = 'data')
SELECT row_key, count(*) AS versions, count(DISTINCT value) AS distinct_values, count(DISTINCT value) - 1 AS hidden
FROM c GROUP BY row_key HAVING count(DISTINCT value) > 1"""

"""Connected components of a graph whose links are a distributed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.session import materialize


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``; the component is its smallest node.

    Alternates two steps until nothing changes: each node's larger neighbours are
    linked to its smallest one, then each node and its smaller neighbours are.  Every
    step is a minimum per node (combined before the shuffle) and a join that adaptive
    execution splits where a node has very many links.  Nodes without a link to
    another node, and null ones, are left out.
    """
    edges = materialize(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct())
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = (both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                  .where("a != b").distinct())
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(low)
        edges = materialize(smaller.where("a != b").distinct())
        # Order-free summary of the links: equal only when a round changed nothing.
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())

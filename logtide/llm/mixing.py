"""Mix sources to target weights, exactly and in a reproducible random order.

Every document gets a hash-random key.  Within its source, documents stand in the order
of these keys, and a distributed prefix sum of their sizes tells how many words come
before each one.  A source's target then cuts that order at an exact word: documents
before the cut are taken, the one at the cut in part, later ones not.  A target above
the source's size repeats the whole source (an epoch) as often as it fits, and cuts the
last epoch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtide.llm.packed import free_name
from logtide.operators.ordered import ordered_prefix
from logtide.session import materialize
from logtide.sources.tables import read_table

#: A source is repeated at most this often; what its weight would ask beyond goes to the others.
MOST_EPOCHS = 3
#: Source tables up to this many rows are broadcast to the documents.
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Number of words (runs without space or control characters 9 to 13); 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weight: Column, most_epochs: float = MOST_EPOCHS) -> DataFrame:
    """Add ``target`` to a table of ``source, source_size``: a share by weight of the total size.

    No target exceeds ``most_epochs`` times its source; the excess is shared among the
    other sources by weight, again and again.  The fixed point is found at once: all
    targets are ``least(level * weight, limit)`` for one level, so the sources reach
    their limits in the order of limit over weight.  A source whose weight is null, not
    a number or not above 0 gets the target 0.
    """
    rated = sizes.withColumn("_weight", F.greatest(F.coalesce(F.nanvl(weight.cast("double"), F.lit(0.0)), F.lit(0.0)), F.lit(0.0)))
    rated = rated.withColumn("_limit", most_epochs * F.col("source_size")).withColumn("_at", F.try_divide("_limit", "_weight"))
    # Sources without a weight stand last, where they change no other source's share.
    order = Window.orderBy(F.col("_at").asc_nulls_last(), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    level = F.try_divide(total - F.coalesce(F.sum("_limit").over(before), F.lit(0)), F.sum("_weight").over(after))
    # The first source that stays under its limit sets the level for all after it.
    free = F.when(F.col("_level") * F.col("_weight") <= F.col("_limit"), F.col("_level"))
    return (rated.withColumn("_level", level)
            .withColumn("_level", F.min(F.struct(F.when(free.isNull(), 1).otherwise(0).alias("off"),
                                                 F.col("_at").alias("at"), free.alias("level")))
                        .over(Window.partitionBy())["level"])
            .withColumn("target", F.when(F.col("_weight") > 0, F.coalesce(
                F.least(F.col("_level") * F.col("_weight"), F.col("_limit")), F.col("_limit").cast("double"))).otherwise(0.0))
            .drop("_weight", "_limit", "_at", "_level"))


def cyclic_weights(most: int = 3) -> Column:
    """Weights 1, 2, ..., ``most``, repeating over the sources in the order of their names, null last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return (rank - 1) % most + 1


def mix(documents: DataFrame, weight: Column | None = None, *, seed: int = 0, most_epochs: float = MOST_EPOCHS) -> DataFrame:
    """``documents`` with ``size``, ``source_size``, ``target`` and ``taken`` in words, all rows and columns kept.

    ``weight`` is an expression over one row per ``source``; without it weights 1, 2
    and 3 repeat in the order of the names.  ``taken`` counts repeats: 2.5 times its
    size says that a document enters twice whole and once in half.  A null source is a
    source of its own, documents without words take nothing.  Reruns agree, whatever
    the partitioning.  Rows equal in id and text stand at one place of the order; where
    the cut falls on it, they share what is left, each down to a whole word.  Added
    columns whose names ``documents`` has already get a number.
    """
    added = {n: free_name(documents.columns, n) for n in ("size", "source_size", "target", "taken", "_key")}
    size, key = added["size"], added["_key"]
    sized = documents.withColumns({size: word_count(F.col("text")), key: F.xxhash64(F.lit(seed), "doc_id", "text")})
    cuts = _cuts(sized.select("source", F.col(size).alias("size"), F.col(key).alias("key")),
                 weight if weight is not None else cyclic_weights(), most_epochs)
    cut = cuts.select(F.struct("*").alias(free_name(documents.columns, "_cut")))
    c, place = cut[cut.columns[0]], F.struct(sized[key], sized[size])
    end = F.struct(c["cut_key"], c["cut_size"])
    last = F.when(c["cut_key"].isNull() | (place > end), 0).when(place == end, c["cut_share"]).otherwise(sized[size])
    return sized.join(cut, sized["source"].eqNullSafe(c["source"])).select(
        *(sized[f"`{x}`"] for x in documents.columns), sized[size], c["source_size"].alias(added["source_size"]),
        c["target"].alias(added["target"]), (c["epochs"] * sized[size] + last).cast("long").alias(added["taken"]))


def _cuts(rows: DataFrame, weight: Column, most_epochs: float) -> DataFrame:
    """One row per source: its size, target, whole epochs, and where in the order of keys the last epoch ends.

    ``cut_share`` is what a document at the cut gives; without a last epoch the cut is null.
    """
    places = materialize(rows.groupBy("source", "key", "size").agg(F.count("*").alias("copies")))
    sizes = places.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("source_size"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.round("target") / F.col("source_size"))).otherwise(0).cast("long")
    targets = materialize(source_targets(sizes, weight, most_epochs)
                          .withColumn("number", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
                          .withColumn("epochs", whole)
                          .withColumn("rest", F.round("target").cast("long") - whole * F.col("source_size")))
    few = targets.count() <= BROADCAST_SOURCES
    of = targets.select(F.col("source").alias("name"), "number", "rest")
    of = F.broadcast(of) if few else of
    words = places.join(of, F.col("source").eqNullSafe(F.col("name"))).select(
        "number", "rest", "key", "size", "copies", (F.col("size") * F.col("copies")).alias("words"))
    blocks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = ordered_prefix(words, ["key", "size"], "words", "before", group_by=["number"], how="sum", blocks=blocks)
    cut = placed.where("before < rest and before + words >= rest").select(
        "number", F.col("key").alias("cut_key"), F.col("size").alias("cut_size"),
        F.floor((F.col("rest") - F.col("before")) / F.col("copies")).alias("cut_share"))
    found = materialize(targets.join(cut, "number", "left").drop("number", "rest"))
    return F.broadcast(found) if few else found


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes from each document: ``doc_id, size, source_size, target, taken``."""
    return mix(read_table(spark, root, "documents")).select("doc_id", "size", "source_size", "target", "taken")

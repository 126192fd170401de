"""Toxicity of texts: gradient-boosted trees over a few dense features, with isotonic calibration.

The features of a text are rates, so texts of any length compare: how many of its words
are in a lexicon of insults and how strong they are, how near these stand to a word that
addresses the reader, how many are written in disguise (``id10t``), and the shares of
capitals, punctuation and exclamation marks.

The lexicon is learned too, from documents that the trees never see: a word enters it
when toxic documents have it far more often than others.  This works for any language.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm.packed import fold, lower, pieces, runs, span_hashes, text_bytes
from logtide.session import materialize
from logtide.sources.tables import read_table

#: Labelled rows that training reads at most, about.
TRAINING_ROWS = 16_000
LEXICON_WORDS = 5_000
#: A lexicon word is in at least this many toxic texts, and this many times as frequent there as in others.
LEAST_TEXTS, LEAST_RATIO = 3, 8.0
FEATURES = ("lexicon", "strongest", "near_reader", "disguised", "capitals", "punctuation", "exclamations")
#: Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = ("you your yours yourself du dich dir dein deine ihr euch euer tu te toi ton ta tes vous votre vos "
                 "tú ti tus usted ustedes vosotros vuestro").split()

_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
_SIGN = np.zeros(256, dtype=bool)
_SIGN[33:48] = _SIGN[58:65] = _SIGN[91:97] = _SIGN[123:127] = True
#: Letters that the digits and signs 0, 1, 3, 4, 5, 7, @ and $ stand for in disguised words.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[np.frombuffer(b"013457@$", np.uint8)] = np.frombuffer(b"oieastas", np.uint8)


def _hash_words(words: list[str]) -> np.ndarray:
    data, at = text_bytes(pa.array(words, pa.string()))
    return span_hashes(lower(data), at[:-1], at[1:])


def text_features(text: Column, lexicon: dict[str, float]) -> Column:
    """The ``FEATURES`` of a text as an array; all are 0 for a null or empty text.  ``lexicon`` maps words to strengths."""
    hashes, strengths = _hash_words(list(lexicon)), np.array(list(lexicon.values()), dtype=float)
    order = np.argsort(hashes)
    hashes, strengths = np.append(hashes[order], np.uint64(2**64 - 1)), np.append(strengths[order], 0.0)
    reader = np.sort(_hash_words(SECOND_PERSON))

    def strength(words):
        at = np.searchsorted(hashes, words)
        return np.where(hashes[at.clip(max=len(hashes) - 1)] == words, strengths[at.clip(max=len(hashes) - 1)], 0.0)

    def features(data, at):
        rows, size = len(at) - 1, np.maximum(1, np.diff(at))

        def count(row, weight=None):
            return np.bincount(row, weights=weight, minlength=rows)

        start, end, row = runs(_LETTER[data], at)
        word, low = span_hashes(lower(data), start, end), np.maximum(1, count(row))
        found = strength(word)
        hit = np.flatnonzero(found)
        strongest, near = np.zeros(rows), np.zeros(rows)
        np.maximum.at(strongest, row[hit], found[hit])
        address = np.flatnonzero(reader[np.searchsorted(reader, word).clip(max=len(reader) - 1)] == word)
        if len(address) and len(hit):
            right = np.searchsorted(address, hit)
            for side in (address[right.clip(max=len(address) - 1)], address[(right - 1).clip(min=0)]):
                same = row[side] == row[hit]
                np.maximum.at(near, row[hit][same], 1 / (1 + np.abs(side - hit)[same]))
        plain = _PLAIN[data]
        start, end, of = runs(_LETTER[plain], at)
        changed = np.concatenate([[0], np.cumsum(plain != data)])
        odd = changed[end] > changed[start]
        disguised = count(of[odd], strength(span_hashes(lower(plain), start[odd], end[odd])) > 0)
        byte_row = np.repeat(np.arange(rows), np.diff(at))
        capitals, signs, calls = (count(byte_row[mask]) / size for mask in (
            (data >= 65) & (data <= 90), _SIGN[data], data == 33))
        return np.stack([count(row, found) / low, strongest, near, disguised / low, capitals, signs, calls], axis=1)

    @F.arrow_udf("array<double>")
    def of(texts: pa.Array) -> pa.Array:
        found = [features(data, at) for data, at in pieces(texts)]
        values = np.concatenate(found).ravel() if found else np.zeros(0)
        return pa.ListArray.from_arrays(np.arange(0, len(values) + 1, len(FEATURES), dtype=np.int32), values)

    return of(text)


def learn_lexicon(sample: DataFrame) -> dict[str, float]:
    """Words that toxic texts of ``sample`` (``text, label``) have far more often, with the logarithm of how much more."""
    totals = sample.agg(F.sum("label"), F.sum(1 - F.col("label"))).first()
    toxic, clean = (float(x or 0) for x in totals)
    words = sample.select("label", F.explode(F.array_distinct(F.split(F.lower("text"), r"\P{L}+"))).alias("word"))
    ratio = ((F.col("toxic") + 0.5) / (toxic + 1)) / ((F.col("clean") + 0.5) / (clean + 1))
    return {r["word"]: r["strength"] for r in words.where("word != ''").groupBy("word")
            .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
            .where((F.col("toxic") >= LEAST_TEXTS) & (ratio >= LEAST_RATIO))
            .select("word", F.log(ratio).alias("strength")).orderBy(F.desc("strength"), "word").limit(LEXICON_WORDS).collect()}


def score_toxicity(documents: DataFrame, labels: DataFrame, *, rows: int = TRAINING_ROWS, trees: int = 20,
                   depth: int = 3) -> DataFrame:
    """``doc_id, score`` for every row of ``documents``; ``score`` is the calibrated probability of ``toxic``.

    Learns from about ``rows`` labelled documents, chosen by the hashes of their ids: a
    half for the lexicon, a third for the trees, the rest for the calibration.  Ids
    with a null or two different labels teach nothing.  Where one of the labels is
    missing altogether, every score is the share of toxic ones (0.5 without any label).
    """
    usable = (labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)).groupBy("doc_id")
              .agg(F.min("toxic").alias("label"), F.max("toxic").alias("other")).where("label = other"))
    share = min(1.0, rows / max(1, usable.count()))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    picked = usable.where(place < round(share * 1_000_000)).select("doc_id", "label", F.pmod(F.hash("doc_id"), F.lit(6)).alias("part"))
    sample = materialize(documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id")  # at most about ``rows`` ids
                         .select("text", F.col("label").cast("double").alias("label"), "part").limit(2 * rows).repartition(8))
    lexicon = learn_lexicon(sample.where("part < 3"))
    featured = materialize(sample.where("part >= 3").select(
        "label", "part", array_to_vector(text_features(F.col("text"), lexicon)).alias("features")))
    scored = documents.select("doc_id", array_to_vector(text_features(F.col("text"), lexicon)).alias("features"))
    kinds = {(r["trees"], r["label"]) for r in featured.select((F.col("part") < 5).alias("trees"), "label").distinct().collect()}
    if len(kinds) < 4:
        known = sample.agg(F.avg("label")).first()[0]
        return scored.select("doc_id", F.lit(0.5 if known is None else known).alias("score"))
    model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=0).fit(featured.where("part < 5"))
    raw = vector_to_array("probability")[1].alias("raw")
    calibration = IsotonicRegression(featuresCol="raw").fit(
        model.transform(featured.where("part = 5")).select("label", raw).withColumn("weight", F.lit(1.0)))
    return calibration.transform(model.transform(scored).select("doc_id", raw)).select(
        "doc_id", F.col("prediction").alias("score"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document: ``doc_id, held_out, score, predicted``.

    Labels are learned from four folds of five (``held_out`` marks the fifth, whose
    crc32 remainder is 0); ``predicted`` is 1 from a score of 0.5.
    """
    labels = read_table(spark, root, "labels").where(fold(F.col("doc_id"), 5) != 0)
    scored = score_toxicity(read_table(spark, root, "documents"), labels)
    return scored.select("doc_id", F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))

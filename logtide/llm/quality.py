"""Text quality from hashed word n-grams: logistic regression trained with
follow-the-regularised-leader (FTRL-proximal) updates, scored as sparse dot products.

A text is cut into words and runs of punctuation, letter case set aside.  Its features
are the single tokens, the pairs of neighbours, and a mark where a token repeats one of
the two before it, each hashed to one of ``2 ** bits`` weights; a feature's value is its
share of the text.  A score is the logistic of the weights' dot product with these
shares, so scoring is one pass over the texts with a fixed-size weight table and no
shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm.packed import LOWER, WHITE, fold, mix, n_gram_hashes, pieces, runs, span_hashes
from logtide.sources.tables import read_table

BITS = 18
#: Labelled rows that training reads at most, about: 16,000 texts fix the few thousand weights that matter.
TRAINING_ROWS = 16_000
EPOCHS = 4
#: Shares are small numbers; scaled by this they suit the usual learning rates.
SCALE = 8.0
ACCEPT = 0.7

_LETTER = np.zeros(256, dtype=bool)
_LETTER[48:58] = _LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
_REPEAT = np.uint64(0x5851F42D4C957F2D)


def _features(data: np.ndarray, at: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and weight number of every feature of the rows."""
    low = LOWER[data]
    spans = [runs(_LETTER[data], at), runs(~(_LETTER[data] | WHITE[data]), at)]
    start, end, row = (np.concatenate(x) for x in zip(*spans, strict=True))
    order = np.argsort(start, kind="stable")
    token, row = np.empty(len(start), dtype=np.uint64), row[order]
    token[:len(spans[0][0])] = span_hashes(low, *spans[0][:2])
    token[len(spans[0][0]):] = span_hashes(low, *spans[1][:2])
    token = token[order]
    pair, first = n_gram_hashes(token, row, 2)
    again = np.concatenate([i[:len(token) - k][(token[k:] == token[:-k]) & (row[k:] == row[:-k])]
                            for k, i in ((1, row), (2, row))])
    values = np.concatenate([mix(token), pair, np.full(len(again), _REPEAT)])
    return np.concatenate([row, row[first], again]), (values >> np.uint64(64 - bits)).astype(np.int64)


def _ftrl(rows: list[tuple[np.ndarray, np.ndarray, int]], bits: int, epochs: int, alpha: float = 0.3,
          beta: float = 1.0, l1: float = 0.02, l2: float = 0.02) -> np.ndarray:
    """FTRL-proximal over (weight numbers, values, label) rows; the last weight is the intercept."""
    z, n = np.zeros((1 << bits) + 1), np.zeros((1 << bits) + 1)

    def weights(i):
        return np.where(np.abs(z[i]) <= l1, 0.0, -(z[i] - np.sign(z[i]) * l1) / ((beta + np.sqrt(n[i])) / alpha + l2))

    for _ in range(epochs):
        for i, x, label in rows:
            w = weights(i)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - label) * x
            squares = n[i] + g * g
            z[i] += g - (np.sqrt(squares) - np.sqrt(n[i])) / alpha * w
            n[i] = squares
    return weights(np.arange(len(z))).astype(np.float32)


def train(documents: DataFrame, labels: DataFrame, label: str = "quality", *, rows: int = TRAINING_ROWS,
          bits: int = BITS, epochs: int = EPOCHS) -> np.ndarray:
    """Weights of the classifier, learned from about ``rows`` labelled documents.

    The sample is the labelled ids with the smallest hashes.  Ids with a null or two
    different labels, and labels without a document, teach nothing; with no usable
    label at all every weight is 0 and every score 0.5.  Training reads the sample in
    one task, in the order of the hashes, so reruns agree.
    """
    usable = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)).groupBy("doc_id")
              .agg(F.min(label).alias("_label"), F.max(label).alias("_other")).where("_label = _other"))
    share = min(1.0, rows / max(1, usable.count()))
    picked = usable.where((F.xxhash64("doc_id") % 1_000_000 + 1_000_000) % 1_000_000 < round(share * 1_000_000))
    sample = (documents.select("doc_id", "text")
              .join(F.broadcast(picked.select("doc_id", "_label")), "doc_id")  # at most about ``rows`` ids
              .select("text", "_label", F.xxhash64("doc_id", "text").alias("_order"))
              .limit(2 * rows).repartition(1).sortWithinPartitions("_order"))

    def learn(batches):
        seen = []
        for batch in batches:
            label_of = batch.column("_label").to_numpy(zero_copy_only=False)
            done = 0
            for data, at in pieces(batch.column("text")):
                row, feature = _features(data, at, bits)
                order = np.argsort(row, kind="stable")
                cuts = np.searchsorted(row[order], np.arange(len(at)))
                for k in range(len(at) - 1):
                    i, count = np.unique(feature[order[cuts[k]:cuts[k + 1]]], return_counts=True)
                    x = count * (SCALE / max(1, count.sum()))
                    seen.append((np.append(i, 1 << bits), np.append(x, 1.0), int(label_of[done + k])))
                done += len(at) - 1
        yield pa.RecordBatch.from_arrays([pa.array([_ftrl(seen, bits, epochs).tobytes()], pa.binary())], ["weights"])

    learned = sample.mapInArrow(learn, "weights binary").collect()
    return np.frombuffer(bytes(learned[0][0]), np.float32) if learned else np.zeros((1 << bits) + 1, np.float32)


def score(text: Column, weights: np.ndarray) -> Column:
    """Probability that a text is good, from 0 to 1.  A null or empty text scores the intercept alone."""
    bits = (len(weights) - 1).bit_length() - 1

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        out = []
        for data, at in pieces(texts):
            row, feature = _features(data, at, bits)
            total = np.bincount(row, weights=weights[feature], minlength=len(at) - 1)
            count = np.maximum(1, np.bincount(row, minlength=len(at) - 1))
            out.append(1 / (1 + np.exp(-np.clip(total * SCALE / count + weights[-1], -35, 35))))
        return pa.array(np.concatenate(out) if out else np.zeros(0), pa.float64())

    return scored(text)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document: ``doc_id, held_out, score, predicted``.

    Labels are learned from three folds of four (``held_out`` marks the fourth, whose
    crc32 remainder is 2); ``predicted`` is 1 from a score of 0.7.  Rows stay as they
    are in the table: repeated ids give repeated rows, a null id is never held out.
    """
    documents, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    weights = train(documents, labels.where(fold(F.col("doc_id"), 4) != 2))
    scored = documents.select("doc_id", F.coalesce(fold(F.col("doc_id"), 4) == 2, F.lit(False)).alias("held_out"),
                              score(F.col("text"), weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))

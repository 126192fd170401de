"""Frequent words over time, from one small summary per hour.

A summary is a frequent-items sketch: it tracks a bounded number of words, and its counts are off by
a small share of all words at most.  Summaries merge, so days and weeks never need the lines again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtide.functions.text import words
from logtide.functions.time import local_day, local_hour
from logtide.operators.records import distinct_records
from logtide.plans.delivery import DEFAULT_TOPIC, topic_lines
from logtide.sources.tables import read_table

#: Words that a summary tracks; counts are then off by less than 0.02% of all words.
TRACKED_WORDS = 20_000


def hourly_word_summaries(lines: DataFrame, tz: str = "Asia/Shanghai", tracked: int = TRACKED_WORDS) -> DataFrame:
    """``day, hour, summary`` of the words in ``timestamp, line`` rows; day and hour are those of ``tz``."""
    each = lines.select(local_day("timestamp", tz).cast("string").alias("day"), local_hour("timestamp", tz).alias("hour"),
                        F.explode(words("line")).alias("word"))
    return each.groupBy("day", "hour").agg(F.expr(f"approx_top_k_accumulate(word, {int(tracked)})").alias("summary"))


def frequent_words(summaries: DataFrame, k: int = 10, tracked: int = TRACKED_WORDS) -> DataFrame:
    """The ``k`` most frequent words of every day and week (from Monday), from hourly summaries alone.

    An hour may have several summaries, such as one for each batch of a stream.
    """
    day = F.col("day").cast("date")
    periods = F.array(F.struct(F.lit("day").alias("period"), F.col("day").alias("period_start")),
                      F.struct(F.lit("week").alias("period"), F.date_trunc("week", day).cast("date").cast("string").alias("period_start")))
    merged = summaries.select(F.inline(periods), "summary").groupBy("period", "period_start").agg(
        F.expr(f"approx_top_k_combine(summary, {int(tracked)})").alias("summary"))
    # A few more than k, so that ties at the end are broken by the word.
    top = merged.select("period", "period_start", F.inline(F.expr(f"approx_top_k_estimate(summary, {int(k) + 100})")))
    order = Window.partitionBy("period", "period_start").orderBy(F.desc("count"), "item")
    ranked = top.select("period", "period_start", F.row_number().over(order).alias("rank"), F.col("item").alias("word"),
                        F.col("count").alias("est_count"))
    return ranked.where(F.col("rank") <= int(k))


def frequent_words_over_time(spark: SparkSession, root: str, topic: str = DEFAULT_TOPIC, k: int = 10,
                             tz: str = "Asia/Shanghai") -> DataFrame:
    """The ``k`` most frequent words of a topic's lines per day and week: ``period, period_start, rank, word, est_count``."""
    lines = topic_lines(distinct_records(read_table(spark, root, "topic_records").where(F.col("topic") == topic)))
    return frequent_words(hourly_word_summaries(lines, tz), k)

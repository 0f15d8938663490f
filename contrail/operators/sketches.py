"""Approximate aggregates in bounded memory: distinct counts and frequent items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_tails_by_month(flights: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null tail numbers per (year, month)."""
    return (flights.groupBy("year", "month")
                   .agg(F.approx_count_distinct("tail_num", rsd).cast("double").alias("tails_estimate")))


def frequent_words(tokens: DataFrame, support: float = 0.005, tracked: int = 65_536) -> DataFrame:
    """``(word, count_estimate)``: words that make up a share ``support`` of all tokens or more.

    One aggregation counts the tokens and keeps a sketch of the most frequent ones, which tracks
    ``tracked`` words at most. Its counts are off by less than 4 / ``tracked`` of all tokens, so
    words within that of ``support`` are reported too.
    """
    most = int(1 / support) + 1
    found = tokens.agg(F.count(F.lit(1)).alias("total"), F.expr(f"approx_top_k(word, {2 * most}, {tracked})").alias("top"))
    return (found.select("total", F.explode("top").alias("t"))
                 .where(F.col("t.count") >= (support - 4 / tracked) * F.col("total"))
                 .select(F.col("t.item").alias("word"), F.col("t.count").alias("count_estimate")))

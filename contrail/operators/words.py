"""Word counts over quotes, in the clean-first and split-first variants, and the top words."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.text import PUNCTUATION, WHITESPACE_RUN


def clean_first_tokens(quotes: DataFrame, quote_col: str = "quote", keep: list[str] | None = None) -> DataFrame:
    """One row per word: lower-case, delete punctuation, split on whitespace, drop empty tokens.

    ``keep`` names columns to carry along. Exploding first and filtering rows afterwards keeps every step in whole-stage codegen (array
    lambdas would be evaluated outside it).
    """
    cleaned = F.translate(F.lower(F.col(quote_col)), PUNCTUATION, "")
    return (quotes.select(*(keep or []), F.explode(F.split(cleaned, WHITESPACE_RUN, -1)).alias("word"))
                  .where(F.length("word") > 0))


def split_first_tokens(quotes: DataFrame, quote_col: str = "quote") -> DataFrame:
    """One row per token: split on whitespace, drop empty tokens, then lower-case and delete
    punctuation, so a punctuation-only token becomes the empty word."""
    tokens = (quotes.select(F.explode(F.split(F.col(quote_col), WHITESPACE_RUN, -1)).alias("token"))
                    .where(F.length("token") > 0))
    return tokens.select(F.translate(F.lower("token"), PUNCTUATION, "").alias("word"))


def count_words(tokens: DataFrame) -> DataFrame:
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_clean_first(quotes: DataFrame) -> DataFrame:
    """``(word, count)``: lower-case, delete punctuation, split; no empty word."""
    return count_words(clean_first_tokens(quotes))


def word_count_split_first(quotes: DataFrame) -> DataFrame:
    """``(word, count)``: split, then lower-case and delete punctuation per token; may count ''."""
    return count_words(split_first_tokens(quotes))


def top_words(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words, ties by word; ``rank`` 1..k.

    A global ``row_number`` window with a limit filter: Spark keeps a per-partition top ``k``
    before the single final sort, so only ``k`` rows per task move.
    """
    w = Window.orderBy(F.desc("count"), F.asc("word"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(F.col("rank").cast("int"), "word", "count")


def author_word_weights(quotes: DataFrame) -> DataFrame:
    """``(author, word, count, authors, weight)``: how much each word sets its author apart.

    The weight is the word's share of the author's words times the log of how few authors use it.
    Rows without an author or quote are left out.
    """
    words = clean_first_tokens(quotes.where("author is not null"), keep=["author"])
    counts = words.groupBy("author", "word").agg(F.count(F.lit(1)).alias("count"))
    totals = counts.groupBy("author").agg(F.sum("count").alias("_total"))
    users = counts.groupBy("word").agg(F.count(F.lit(1)).alias("authors"))
    number = totals.select(F.count(F.lit(1)))
    weight = F.col("count") / F.col("_total") * F.log(number.scalar() / F.col("authors"))
    return (counts.join(totals, "author").join(users, "word")
                  .select("author", "word", "count", "authors", weight.alias("weight")))

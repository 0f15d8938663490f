"""Batches of documents of similar length, with the least padding.

A histogram of all lengths goes into a dynamic program that chooses the bucket boundaries for
which padding every sequence to its bucket's boundary adds the fewest words. Inside a bucket,
shuffled sequences form batches that fill the word budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.shared import read, running_total, stored, text_key, word_count

MAX_WORDS = 4096
BUCKETS = 16
BATCH_WORDS = 65_536
SHARDS = 1024


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """The ``buckets`` or fewer boundaries that minimise padding, ascending.

    ``lengths`` are distinct and ascending. Padding a bucket that ends at ``lengths[j]`` costs
    that length for each sequence; their own words are the same for every choice, so only the
    padded total counts.
    """
    n = len(lengths)
    if n == 0:
        return []
    seen = np.concatenate(([0], np.cumsum(counts, dtype=np.int64))).astype(np.float64)
    cost = np.full(n + 1, np.inf)
    cost[0] = 0.0
    choices = []
    for _ in range(min(buckets, n)):
        nxt, came = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64)
        nxt[0] = 0.0
        for j in range(1, n + 1):
            total = cost[:j] + (seen[j] - seen[:j]) * lengths[j - 1]
            came[j] = int(np.argmin(total))
            nxt[j] = total[came[j]]
        cost = nxt
        choices.append(came)
    found, j = [], n
    for came in reversed(choices):
        if j == 0:
            break
        found.append(int(lengths[j - 1]))
        j = int(came[j])
    return found[::-1]


def sequences(docs: DataFrame, max_words: int = MAX_WORDS) -> DataFrame:
    """``(doc_id, text_key, part, first_word, words)``: documents as sequences of at most
    ``max_words`` words. A longer document gives several; a text without words gives none."""
    sized = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), word_count(F.col("text")).alias("size"))
    parts = F.sequence(F.lit(0).cast("long"), F.floor((F.col("size") - 1) / max_words))
    return (sized.where("size > 0").withColumn("part", F.explode(parts))
                 .withColumn("first_word", F.col("part") * max_words)
                 .select("doc_id", "text_key", "part", "first_word",
                         F.least(F.col("size") - F.col("first_word"), F.lit(max_words)).alias("words")))


def packed(docs: DataFrame, max_words: int = MAX_WORDS, buckets: int = BUCKETS,
           batch_words: int = BATCH_WORDS) -> DataFrame:
    """``(doc_id, part, first_word, words, padded_words, batch, row)`` per sequence of ``docs``.

    ``padded_words`` is the boundary of the sequence's bucket. Batches are numbered within their
    bucket, and rows within their batch; a batch has as many rows as fit ``batch_words`` when
    padded, one at least, and only the last batch of a bucket may have fewer. Rows are shuffled by
    a hash, so reruns agree. Null ids are kept; repeated rows are sequences of their own. The
    histogram that reaches the driver has at most ``max_words`` rows.
    """
    cut = stored(sequences(docs, max_words), "sequences")
    histogram = sorted(cut.groupBy("words").count().collect())
    lengths, counts = (np.array([r[i] for r in histogram], np.int64) for i in (0, 1))
    bounds = F.array(*[F.lit(b) for b in best_boundaries(lengths, counts, buckets)]).cast("array<long>")
    shuffled = (cut.withColumn("padded_words", F.array_min(F.filter(bounds, lambda b: b >= F.col("words"))))
                   .withColumn("shuffle", F.xxhash64(F.lit("pack"), "doc_id", "text_key", "part"))
                   .withColumn("shard", F.pmod("shuffle", F.lit(SHARDS))))
    ranked = running_total(shuffled, ["padded_words"], "shard", ["shuffle", "doc_id", "text_key", "part"],
                           F.lit(1).cast("long"), "rank")
    rows = F.greatest(F.floor(F.lit(batch_words) / F.col("padded_words")), F.lit(1))
    return ranked.select("doc_id", "part", "first_word", "words", "padded_words",
                         F.floor(F.col("rank") / rows).alias("batch"), (F.col("rank") % rows).alias("row"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length buckets and batches for all documents."""
    return packed(read(spark, data_dir, "documents"))

"""Exact top-k search by vector approximation.

Each component is kept a second time as the number of a cell, of which there are few. A scan of
the cells bounds every vector's inner product with the query from below and above. Vectors whose
upper bound is under the k-th highest lower bound are out; the others are read exactly, highest
upper bound first, until no bound left reaches the k-th result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.search import best, nearest, usable
from contrail.llm.shared import read

RESULTS = 20
EVERY = 20
SCALE = 64
CELLS = 16
READ_AT_ONCE = 256


def cells(column: np.ndarray, number: int = CELLS) -> tuple[np.ndarray, np.ndarray]:
    """For each value the lowest and the highest value of its cell; cells hold about as many each."""
    edges = np.unique(np.quantile(column, np.linspace(0, 1, number + 1)[1:-1], method="lower"))
    code = np.searchsorted(edges, column, "left")
    low, high = np.full(len(edges) + 1, np.inf), np.full(len(edges) + 1, -np.inf)
    np.minimum.at(low, code, column)
    np.maximum.at(high, code, column)
    return low[code], high[code]


def approximation_search(k: int, number: int = CELLS):
    """The search of one block (see ``search.nearest``) over whole-number components."""

    def make(ids: np.ndarray, vectors: np.ndarray):
        ends = [cells(column, number) for column in vectors.T]
        middle = np.stack([(low + high) / 2 for low, high in ends], axis=1)
        half = np.stack([(high - low) / 2 for low, high in ends], axis=1)

        def search(query: int, vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            about, off = middle @ vector, half @ np.abs(vector)
            upper, lower = about + off, np.where(ids == query, -np.inf, about - off)
            least = np.partition(lower, -k)[-k] if len(lower) > k else -np.inf
            rows = np.flatnonzero((upper >= least) & (ids != query))
            rows = rows[np.argsort(-upper[rows])]
            kept, scores = np.empty(0, np.int64), np.empty(0)
            for start in range(0, len(rows), READ_AT_ONCE):
                if len(kept) == k and upper[rows[start]] < scores[-1]:
                    break
                new = rows[start:start + READ_AT_ONCE]
                kept, scores = np.append(kept, new), np.append(scores, vectors[new] @ vector)
                top = best(scores, ids[kept], k)
                kept, scores = kept[top], scores[top]
            return kept, scores

        return search

    return make


def exact_top(vectors: DataFrame, queries: DataFrame, k: int = RESULTS, scale: int = SCALE) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` highest whole-number inner products of each query.

    Both tables have ``vec_id`` and ``embedding``; a component x counts as ``floor(scale * x)``.
    Vectors that are null or hold null or non-finite components take no part, nor do null ids.
    Scores are exact as long as they and their parts stay below 2**53.
    """
    def ready(table: DataFrame) -> DataFrame:
        whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
        return table.where(usable(F.col("embedding"))).select("vec_id", whole.alias("vector"))

    return nearest(ready(vectors), ready(queries), approximation_search(k), k).withColumn("score", F.col("score").cast("long"))


def embedding_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """The highest-scoring embeddings of every twentieth embedding."""
    table = read(spark, data_dir, "embeddings")
    return exact_top(table, table.where(F.col("vec_id") % EVERY == 0))

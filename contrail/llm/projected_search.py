"""Approximate nearest neighbours by few stable projections.

Vectors are projected onto a few random Gaussian directions, and a kd-tree indexes the
projections. For a query, the tree hands out leaves by projected distance, and their vectors
are checked on the original components. The squared ratio of projected to true distance follows a
chi-square distribution, which tells how likely a vector nearer than the k-th result so far could
still be ahead; the search stops when that chance is small enough.

The measure is the inner product. An extra component that fills every vector up to the longest
one's length turns the largest inner product into the smallest distance.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.search import best, nearest, usable
from contrail.llm.shared import read

NEIGHBOURS = 20
EVERY = 20
DIRECTIONS = 12
CONFIDENCE = 0.97
LEAF = 64


def chi_square_quantile(share: float, degrees: int) -> float:
    """The value below which a chi-square variable of even ``degrees`` stays with chance ``share``."""
    def below(x: float) -> float:
        return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(degrees // 2))

    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < share else (low, middle)
    return high


def kd_leaves(points: np.ndarray, size: int = LEAF) -> list[np.ndarray]:
    """The leaves of a kd-tree as arrays of row numbers, split at the median of the widest side."""
    work, found = [np.arange(len(points))], []
    while work:
        rows = work.pop()
        if len(rows) <= size:
            found.append(rows)
            continue
        own = points[rows]
        side = own[:, np.argmax(np.ptp(own, axis=0))]
        order, half = np.argpartition(side, len(rows) // 2), len(rows) // 2
        work += [rows[order[:half]], rows[order[half:]]]
    return found


def projected_search(k: int, directions: int = DIRECTIONS, confidence: float = CONFIDENCE):
    """The search of one block (see ``search.nearest``)."""
    quantile = chi_square_quantile(confidence, directions)

    def make(ids: np.ndarray, vectors: np.ndarray):
        lengths = np.einsum("ij,ij->i", vectors, vectors)
        longest = lengths.max()
        fill = np.sqrt(np.maximum(longest - lengths, 0.0))
        onto = np.random.default_rng(7).standard_normal((vectors.shape[1] + 1, directions))
        points = vectors @ onto[:-1] + fill[:, None] * onto[-1]
        leaves = kd_leaves(points)
        # Stored leaf by leaf, so that a leaf is read in one piece.
        place = np.concatenate(leaves)
        ids, vectors, points = ids[place], vectors[place], points[place]
        ends = np.cumsum([len(rows) for rows in leaves])
        starts = ends - [len(rows) for rows in leaves]
        low, high = np.minimum.reduceat(points, starts), np.maximum.reduceat(points, starts)
        slots = np.arange(len(ids))

        def search(query: int, vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            at, base = vector @ onto[:-1], vector @ vector + longest
            gaps = np.maximum(0, np.maximum(low - at, at - high))
            bounds = np.einsum("ij,ij->i", gaps, gaps)
            order = np.argsort(bounds)
            bounds = bounds[order]
            kept, scores = np.empty(0, np.int64), np.empty(0)
            opened, step, limit = 0, 8, np.inf
            while opened < len(order) and bounds[opened] <= limit:
                new = np.concatenate([slots[starts[i]:ends[i]] for i in order[opened:opened + step]])
                opened, step = min(opened + step, len(order)), 2 * step
                apart = points.take(new, axis=0) - at
                near = new[np.einsum("ij,ij->i", apart, apart) <= limit]
                near = near[ids[near] != query]
                found = np.einsum("ij,j->i", vectors.take(near, axis=0), vector)
                if len(kept) == k:
                    near, found = near[found >= scores[-1]], found[found >= scores[-1]]
                kept, scores = np.append(kept, near), np.append(scores, found)
                top = best(scores, ids[kept], k)
                kept, scores = kept[top], scores[top]
                if len(kept) == k:
                    limit = max(0.0, base - 2 * scores[-1]) * quantile
            return place[kept], scores

        return search

    return make


def approximate_neighbours(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: about the ``k`` largest inner products of each query.

    Both tables have ``vec_id`` and ``embedding``. Vectors that are null, zero or hold null or
    non-finite components take no part, nor do null ids. Scores are exact, in double precision.
    """
    def ready(table: DataFrame) -> DataFrame:
        return (table.where(usable(F.col("embedding")) & F.exists("embedding", lambda x: x != 0))
                     .select("vec_id", F.col("embedding").cast("array<double>").alias("vector")))

    return nearest(ready(vectors), ready(queries), projected_search(k), k)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest embeddings of every twentieth embedding."""
    table = read(spark, data_dir, "embeddings")
    return approximate_neighbours(table, table.where(F.col("vec_id") % EVERY == 0))

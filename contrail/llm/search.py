"""Search a set of query vectors against all vectors, block by block.

Vectors are dealt into blocks of bounded size. Each block goes to one task, followed by all
queries, so a task holds one block and a batch of queries at a time. Every block yields its best
``k`` results per query; the best of those are the answer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Vectors are dealt into BLOCKS blocks, unless these had fewer vectors than make an index worthwhile, or
# more numbers than a task can hold several times over.
BLOCKS = 64
SMALLEST_BLOCK = 8_192
LARGEST_BLOCK_NUMBERS = 16_777_216

# Makes the search of one block: from ids and vectors to a function of one query's id and vector,
# which returns the positions of its results and their scores, best first.
MakeSearch = Callable[[np.ndarray, np.ndarray], Callable[[int, np.ndarray], tuple[np.ndarray, np.ndarray]]]


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor empty and all its components are finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & ~F.coalesce(bad, F.lit(True))


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to the smaller id, best first."""
    if len(scores) > 4 * k:
        rows = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
        return rows[np.lexsort((ids[rows], -scores[rows]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def searched(make: MakeSearch):
    """Task function: answers the queries that follow each block's vectors in sorted rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ids, vectors, search = None, [], [], None
        for batch in batches:
            keys, asks, own = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            cuts = np.flatnonzero((keys[1:] != keys[:-1]) | (asks[1:] != asks[:-1])) + 1
            for start, end in zip([0, *cuts], [*cuts, len(keys)]):
                if start == end:
                    continue
                rows = batch.column(3).slice(start, end - start).flatten().to_numpy().reshape(end - start, -1)
                if keys[start] != block:
                    block, ids, vectors, search = keys[start], [], [], None
                if not asks[start]:
                    ids.append(own[start:end])
                    vectors.append(rows)
                    continue
                if search is None:
                    if not ids:
                        continue
                    ids, vectors = np.concatenate(ids), np.concatenate(vectors)
                    search = make(ids, vectors)
                for query, vector in zip(own[start:end].tolist(), rows):
                    found, scores = search(query, vector)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(found), query)), pa.array(ids[found]), pa.array(scores, pa.float64())],
                        ["query_id", "vec_id", "score"])

    return run


def block_number(rows: int, longest: int) -> int:
    """How many blocks ``rows`` vectors of up to ``longest`` components make; the same on any cluster."""
    largest = max(1, LARGEST_BLOCK_NUMBERS // longest)
    return max(1, -(-rows // min(largest, max(SMALLEST_BLOCK, -(-rows // BLOCKS)))))


def nearest(vectors: DataFrame, queries: DataFrame, make: MakeSearch, k: int) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` best results of every query.

    Both tables have ``vec_id`` and ``vector``, an array of doubles; null ids take no part, and a
    query's own id is not among its results. Queries meet vectors of their own length only. Of
    repeated queries one is answered. Ties go to the smaller id.
    """
    vectors = vectors.where("vec_id is not null")
    rows, longest = vectors.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    blocks = block_number(rows, longest)
    of_length = F.size("vector").cast("long") * blocks
    stored = vectors.select((of_length + F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).alias("block"),
                            F.lit(False).alias("asks"), "vec_id", "vector")
    asked = (queries.where("vec_id is not null").dropDuplicates(["vec_id"])
                    .select(F.explode(F.sequence(of_length, of_length + blocks - 1)).alias("block"),
                            F.lit(True).alias("asks"), "vec_id", "vector"))
    dealt = stored.unionByName(asked).repartition(blocks, "block").sortWithinPartitions("block", "asks")
    found = dealt.mapInArrow(searched(make), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                 .select("query_id", "rank", "vec_id", "score"))

"""Ranked word search: the documents that say most of what a text says, by whole-number scores.

A document is a sparse vector of impacts: how much each word counts in it, by its frequency there
and the document's length. A query is a vector of word weights, higher for rare words, and a score
is the inner product of the two. Documents lie in blocks of similar vector length. The longest a
score can be is the product of both lengths, so a query visits only blocks that can still reach its
best results so far. In a block, the query's heaviest words are added up first; what is left of both
vectors bounds the rest, and only documents that can still get in are scored in full.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm.shared import read, stored, value_filter

# Letters and digits, lower-cased where they are A-Z, and every byte of other alphabets; the rest parts words.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
SEED = 42
# Bits of the filter that says which words no query has. Its size is fixed: 512 kB.
FILTER_BITS = 1 << 22
# Words that a task remembers the hashes of.
REMEMBERED = 1 << 20
# Vector lengths of one class differ by less than this factor.
LENGTH_STEP = 1.15
# Class of the longest possible vector: a million for each of 2**63 words.
LAST_CLASS = 256
# Words of all documents in a block; one task holds a block.
BLOCK_TERMS = 1 << 21
# The heaviest words of a query are added up until this share of its squared length is left.
LEFT_OVER = 0.1


def counted_terms(known: bytes | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task function: ``(id, text)`` to ``(id, size, terms, counts)``, terms as 64-bit hashes.

    ``size`` counts all words of the text; ``terms`` leaves out what the filter ``known`` excludes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = None if known is None else np.unpackbits(np.frombuffer(known, np.uint8), bitorder="little").tobytes()
        hashes: dict[bytes, int | None] = {}

        def hashed(word: bytes) -> int | None:
            if len(hashes) > REMEMBERED:
                hashes.clear()
            value = xxhash.xxh64_intdigest(word, SEED)
            hashes[word] = value if bits is None or bits[value % FILTER_BITS] else None
            return hashes[word]

        for batch in batches:
            sizes, ends, terms, counts = [], [0], [], []
            for text in batch.column(1):
                words = (text.as_py() or "").encode("utf-8", "replace").translate(TERM_BYTES).split()
                for word, count in Counter(words).items():
                    value = hashes[word] if word in hashes else hashed(word)
                    if value is not None:
                        terms.append(value)
                        counts.append(count)
                sizes.append(len(words))
                ends.append(len(terms))
            at = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()),
                 pa.ListArray.from_arrays(at, pa.array(np.array(terms, np.uint64).view(np.int64))),
                 pa.ListArray.from_arrays(at, pa.array(counts, pa.int32()))], ["id", "size", "terms", "counts"])

    return run


def terms_of(rows: DataFrame, key: str, known: bytes | None = None) -> DataFrame:
    """``(id, size, terms, counts)`` of the texts of ``rows``, with ``key`` as the id."""
    slim = rows.select(F.col(key).cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    return slim.mapInArrow(counted_terms(known), "id long, size long, terms array<long>, counts array<int>")


def impacts(documents: int, words: int) -> Column:
    """What each word of ``counts`` says in a document of ``size`` words, up to a million.

    ``documents`` and ``words`` are those of the whole table: a document of average length has length 100.
    """
    length = 50 + F.call_function("div", F.col("size").cast("decimal(19,0)") * F.lit(50 * documents).cast("decimal(19,0)"),
                                  F.lit(max(words, 1)).cast("decimal(19,0)"))
    return F.transform("counts", lambda n: F.call_function(
        "div", 1_000_000_000 * n.cast("long"), 1000 * n.cast("long") + 20 * length).cast("int"))


class Block:
    """Documents of one block, by word and by document."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, values: np.ndarray):
        self.ids, self.terms, self.values = ids, terms, values
        self.ends = np.cumsum(sizes)
        self.starts = self.ends - sizes
        rows = np.repeat(np.arange(len(ids)), sizes)
        self.squares = np.bincount(rows, values.astype(float) ** 2, len(ids))
        order = np.argsort(terms, kind="stable")
        self.rows, self.by_term = rows[order], values[order].astype(float)
        self.found, self.first = np.unique(terms[order], return_index=True)
        self.last = np.append(self.first[1:], len(order))

    def best(self, terms: np.ndarray, weights: np.ndarray, floor: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and scores of the documents that may be among the best ``k``, none below ``floor``."""
        left = float((weights.astype(float) ** 2).sum())
        enough = LEFT_OVER * left
        sums, squares = np.zeros(len(self.ids)), self.squares.copy()
        for i in np.argsort(-weights, kind="stable"):
            if left <= enough:
                break
            left -= float(weights[i]) ** 2
            at = np.searchsorted(self.found, terms[i])
            if at < len(self.found) and self.found[at] == terms[i]:
                rows, values = self.rows[self.first[at]:self.last[at]], self.by_term[self.first[at]:self.last[at]]
                sums[rows] += weights[i] * values
                squares[rows] -= values ** 2
        if len(sums) > k:
            floor = max(floor, np.partition(sums, len(sums) - k)[len(sums) - k])
        most = sums + np.sqrt(max(left, 0.0) * np.maximum(squares, 0.0))
        rows = np.flatnonzero(most * (1 + 1e-9) + 1 >= floor)
        scores = self.scores(rows, terms, weights)
        kept = scores >= max(floor, 1)
        rows, scores = rows[kept], scores[kept]
        order = np.lexsort((self.ids[rows], -scores))[:k]
        return rows[order], scores[order]

    def scores(self, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Exact scores of some documents, in whole numbers."""
        sizes = self.ends[rows] - self.starts[rows]
        ends = np.cumsum(sizes)
        places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[rows] - (ends - sizes), sizes)
        order = np.argsort(terms)
        at = np.minimum(np.searchsorted(terms[order], self.terms[places]), len(terms) - 1)
        weight = np.where(terms[order][at] == self.terms[places], weights[order][at], 0)
        totals = np.concatenate([[0], np.cumsum(weight * self.values[places].astype(np.int64))])
        return totals[ends] - totals[ends - sizes]


def searched(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task function: each block's documents come first, then the queries that visit it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, parts, block = None, [], None
        for batch in batches:
            keys, asks, ids, floors = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(4))
            cuts = np.flatnonzero((keys[1:] != keys[:-1]) | (asks[1:] != asks[:-1])) + 1
            for start, end in zip([0, *cuts], [*cuts, len(keys)]):
                if start == end:
                    continue
                lists = [batch.column(i).slice(start, end - start) for i in (4, 5)]
                sizes = lists[0].value_lengths().to_numpy(zero_copy_only=False)
                terms, values = (x.flatten().to_numpy() for x in lists)
                if keys[start] != key:
                    key, parts, block = keys[start], [], None
                if not asks[start]:
                    parts.append((ids[start:end], sizes, terms, values))
                    continue
                if block is None:
                    if not parts:
                        continue
                    block, parts = Block(*map(np.concatenate, zip(*parts))), []
                at = np.concatenate([[0], np.cumsum(sizes)])
                for i, query in enumerate(ids[start:end].tolist()):
                    mine = slice(at[i], at[i + 1])
                    rows, scores = block.best(terms[mine], values[mine].astype(np.int64), int(floors[start + i]), k)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(rows), query)), pa.array(block.ids[rows]), pa.array(scores, pa.int64())],
                        ["item_id", "doc_id", "score"])

    return run


def ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def length_class(length: Column) -> Column:
    return F.floor(F.log(length) / float(np.log(LENGTH_STEP))).cast("int")


def weighted_queries(terms: DataFrame, found: DataFrame, documents: int) -> DataFrame:
    """``(id, terms, values, length)``: each query's words that documents have, with their weights."""
    held = found.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    rarity = F.lit(float(2 * documents + 2)) / (2 * F.col("n") + 1).cast("double")
    weighted = (terms.join(held, "term").withColumn("value", F.floor(1000 * F.log(rarity)).cast("int"))
                     .where("value > 0"))
    packed = weighted.groupBy("id").agg(F.collect_list(F.struct("term", "value")).alias("all"),
                                        F.sqrt(F.sum(F.col("value").cast("double") ** 2)).alias("length"))
    return packed.select("id", F.col("all.term").alias("terms"), F.col("all.value").alias("values"), "length")


def visited(vectors: DataFrame, queries: DataFrame, classes: DataFrame, blocks: Column, k: int) -> DataFrame:
    """``(item_id, doc_id, score)``: the best of some ``blocks`` of ``vectors``, for queries with a ``floor``.

    A query goes to classes of vectors that are long enough for a score of at least its floor.
    """
    shortest = F.greatest(F.lit(0), length_class(F.greatest(F.col("floor") / F.col("length"), F.lit(1.0))) - 1)
    asked = (queries.select("id", "terms", "values", "floor", F.explode(F.sequence(shortest, F.greatest(shortest, F.lit(LAST_CLASS)))).alias("class"))
                    .join(F.broadcast(classes), "class")
                    .select("class", F.explode(blocks).alias("block"), F.lit(True).alias("asks"), "id", "floor", "terms", "values"))
    rows = vectors.select("class", "block", F.lit(False).alias("asks"), "id", F.lit(0).cast("long").alias("floor"), "terms", "values")
    key = (F.col("class").cast("long") * (1 << 40) + F.col("block")).alias("key")
    dealt = (rows.unionByName(asked).select(key, "asks", "id", "floor", "terms", "values")
                 .repartition("key").sortWithinPartitions("key", "asks"))
    return dealt.mapInArrow(searched(k), "item_id long, doc_id long, score long")


def best_documents(docs: DataFrame, items: DataFrame, k: int = 50, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: for each item, the ``k`` rows of ``docs`` that score highest.

    Both tables have a ``text``; ``item_id`` and ``doc_id`` name the rows. The first block of every
    length class gives each item its first results, and the worst of them the floor for all others.

    Only scores above 0 count; ties go to the smaller id. A null, empty or wordless text has no
    results and is none. Rows of one ``item_id`` are one item, and each row of ``docs`` is a document
    of its own. Rows without an id aren't found, but count for how rare a word is. Other columns are
    ignored.
    """
    terms = stored(terms_of(items.where("item_id is not null"), "item_id")
                   .select("id", F.explode("terms").alias("term")).distinct(), "query-terms")
    found = stored(terms_of(docs, "doc_id", value_filter(terms, "term", FILTER_BITS)), "document-terms")
    documents, words = found.agg(F.count_if(F.col("size") > 0), F.coalesce(F.sum("size"), F.lit(0))).first()
    queries = stored(weighted_queries(terms, found, documents), "queries")
    vectors = (found.where("id is not null and size(terms) > 0").select("id", "terms", impacts(documents, words).alias("values"))
                    .withColumn("length", F.sqrt(F.aggregate("values", F.lit(0.0), lambda sum, x: sum + x.cast("double") * x)))
                    .where("length > 0").withColumn("class", length_class(F.col("length"))))
    per_class = vectors.groupBy("class").agg(F.sum(F.size("terms")).alias("n"))
    classes = stored(per_class.select("class", F.ceil(F.col("n") / block_terms).cast("int").alias("blocks")), "length-classes")
    dealt = (vectors.join(F.broadcast(classes), "class")
                    .withColumn("block", F.pmod(F.xxhash64("id", "terms"), F.col("blocks")).cast("int")))
    first = stored(ranked(visited(dealt.where("block = 0"), queries.withColumn("floor", F.lit(0).cast("long")), classes,
                                  F.array(F.lit(0)), k), k), "first-results")
    floors = first.where(F.col("rank") == k).select(F.col("item_id").alias("id"), F.col("score").alias("floor"))
    again = queries.join(floors, "id", "left").withColumn("floor", F.coalesce("floor", F.lit(0).cast("long")))
    rest = visited(dealt.where("block > 0"), again, classes.where("blocks > 1"), F.sequence(F.lit(1), F.col("blocks") - 1), k)
    return ranked(first.drop("rank").unionByName(rest), k).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item."""
    return best_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))

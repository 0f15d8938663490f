"""Near-duplicate documents by SimHash fingerprints, linked through shared blocks.

Each document gets a 64-bit fingerprint of its word shingles. Fingerprints are cut into six
blocks; two that differ in at most three bits agree in three whole blocks or more, so a join on
every choice of three blocks meets every close pair. Work is done on distinct fingerprints: the
copies of a text are one node. Within a key, links come out as a spanning forest, never as all
pairs, and a key with very many fingerprints is dealt out as pairs of chunks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.shared import read, rows_of, stored, text_key
from contrail.operators.graph import connected_components

BITS = 64
BLOCKS = 6
SEED = 42
# Fingerprints of one key that one task compares; larger keys are dealt out in pairs of chunks.
CHUNK = 20_000
# Shingle hashes whose bits are counted at once: 64 bytes each.
STEP = 1 << 16


def fingerprint(text: str | None, words: int) -> int:
    """SimHash of a text: a bit is set if it is set in over half of the shingles' hashes."""
    parts = (text or "").encode("utf-8", "replace").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(words, len(parts))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[:len(parts) - width + 1].tolist(), ends[width - 1:].tolist())
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], np.uint64)
    counts = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), STEP):
        part = hashes[i:i + STEP].astype(">u8")
        counts += np.unpackbits(part.view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """``(doc_id, text_key, fingerprint)`` per row of ``docs``; the fingerprint is a signed long.

    Letters A-Z are lower-cased; a text shorter than a shingle is one shingle; a null, empty or
    blank text has fingerprint 0.
    """
    slim = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [fingerprint(t.as_py(), words) for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(marks, pa.int64())],
                                             ["doc_id", "text_key", "fingerprint"])

    kind = slim.schema["doc_id"].dataType.simpleString()
    return slim.mapInArrow(run, f"doc_id {kind}, text_key long, fingerprint long")


def block_masks(blocks: int, distance: int) -> list[int]:
    """Masks of every choice of ``blocks - distance`` blocks, as signed longs."""
    cuts = [BITS * i // blocks for i in range(blocks + 1)]
    parts = [((1 << (b - a)) - 1) << a for a, b in zip(cuts, cuts[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - distance)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def spanning_links(marks: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """A spanning forest of the graph that joins marks differing in ``distance`` bits or fewer.

    ``marks`` are unsigned: of a negative number, numpy would count the bits of its absolute value.
    """
    links, rest = [], marks
    while len(rest):
        front, rest = [rest[0]], rest[1:]
        while front and len(rest):
            mark = front.pop()
            near = np.bitwise_count(rest ^ mark) <= distance
            if near.any():
                found = rest[near]
                links += [(int(mark), int(x)) for x in found]
                front += list(found)
                rest = rest[~near]
    return links


def links_in_runs(distance: int):
    """Task function: links among the fingerprints of each run of equal ``key`` in sorted rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(keys: np.ndarray, marks: np.ndarray) -> pa.RecordBatch:
            cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
            found = [pair for part in np.split(marks, cuts) if len(part) > 1
                     for pair in spanning_links(part, distance)]
            pairs = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["src", "dst"])

        keys, marks = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy(zero_copy_only=False)])
            marks = np.concatenate([marks, batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)])
            ended = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if ended:
                yield linked(keys[:ended], marks[:ended])
                keys, marks = keys[ended:], marks[ended:]
        if len(keys):
            yield linked(keys, marks)

    return run


def close_links(marks: DataFrame, distance: int = 3, chunk: int = CHUNK) -> DataFrame:
    """Links ``(src, dst)`` that connect all distinct ``fingerprint`` values within ``distance`` bits."""
    masks = F.array(*[F.lit(m) for m in block_masks(max(BLOCKS, distance + 1), distance)])
    keyed = (marks.select("fingerprint", F.posexplode(masks).alias("choice", "mask"))
                  .select(F.xxhash64("choice", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("key"),
                          "fingerprint"))
    shared_keys = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / chunk).cast("int")
    mine = F.pmod(F.xxhash64("fingerprint"), parts).cast("int")
    dealt = (keyed.join(shared_keys, "key")
                  .select("key", "fingerprint", mine.alias("mine"),
                          F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
                  .select(F.xxhash64("key", F.least("mine", "other"), F.greatest("mine", "other")).alias("key"),
                          "fingerprint"))
    runs = dealt.repartition("key").sortWithinPartitions("key")
    return runs.mapInArrow(links_in_runs(distance), "src long, dst long").distinct()


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 3) -> DataFrame:
    """``(doc_id, text_key, fingerprint, component_id)`` per row of ``docs``.

    Documents link if their fingerprints differ in ``distance`` bits or fewer; ``component_id``
    is the smallest id that can be reached over links, the document's own included. Rows with a
    null id take part; a component of such rows only has a null ``component_id``.
    """
    marked = stored(fingerprints(docs, words), "fingerprints")
    nodes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(close_links(nodes, distance)).select(
        F.col("node").alias("fingerprint"), F.col("component").alias("root"))
    rooted = (nodes.join(groups, "fingerprint", "left")
                   .withColumn("root", F.coalesce("root", "fingerprint")))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(smallest, "root").select("fingerprint", "component_id", "root")
    return marked.join(named, "fingerprint")


def without_near_duplicates(docs: DataFrame, words: int = 3, distance: int = 3) -> DataFrame:
    """One document of each group of near duplicates: the smallest id, ties by text hash."""
    found = near_duplicates(docs, words, distance)
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), "text_key")
    kept = found.groupBy("root").agg(F.min(order).alias("kept")).select("kept.id", "kept.text_key")
    return rows_of(docs, kept, lambda rows: rows)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")

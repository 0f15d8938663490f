"""Documents whose word shingles agree in four fifths or more, found under several orders of shingles.

Put the shingles of all documents in one order, whatever it is. Two documents that agree in a share
``t`` of their shingles then have one in common among the first ``1 - t`` of each, and ``n`` in common
if each has ``n`` more. These first shingles are the keys to join on. Pairs with too few common keys
merely quote the same lines. A second and third order, under which the same must hold, rule out more
pairs before any are compared in full.

Shingles that many documents have come last in every order, so a passage that is everywhere brings
nothing together. Documents that are copies of each other in large numbers share all their shingles
nevertheless. They are first compared with a few documents each; once that has tied them together,
only pairs from different groups are left to compare.

Where many documents still share a key, they are edited forms of one text, most of them a little too
far from each other to link. There one document is taken as the centre, and the others are described by
the shingles in which they differ from it, those they lack included. Two documents as far from the
centre as that link only if they differ from it in the same places, so these shingles, rarest first,
are the keys to join on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm.shared import read, stored, value_filter
from contrail.operators.graph import connected_components

SEED = 42
# Odd factors: one that joins the hashes of words, then one for each order of shingles.
JOIN = 0x9E3779B97F4A7C15
ORDERS = (1, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F)
# Shingles in this many documents or more come last.
FREQUENT = 100
# They are looked for among this share of all shingles, those that come first.
LOOKED_AT = 0.3
# A document has a key more than it needs for every so many of its shingles.
SHINGLES_PER_KEY = 40
# Bits of the filters for frequent shingles and for documents to compare: 4 MB each.
FILTER_BITS = 1 << 25
# With how many others of a group each document is compared before all remaining pairs are.
CENTRES = 8
# Sets of which more than this share a key are joined on how they differ from a centre. Frequent shingles
# are keys of texts only that have little else, so such sets are much alike.
CROWD = FREQUENT


def shingles(text: str | None, words: int) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes; of a shorter text, the whole."""
    parts = (text or "").encode("utf-8", "replace").lower().split()
    width = min(words, len(parts))
    if not parts:
        return np.empty(0, np.uint64)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(p, SEED) for p in parts), np.uint64, len(parts))
    joined = np.full(len(parts) - width + 1, width, np.uint64)
    for i in range(width):
        joined = joined * np.uint64(JOIN) + hashes[i:len(parts) - width + 1 + i]
    joined ^= joined >> np.uint64(32)
    joined *= np.uint64(ORDERS[1])
    return np.unique(joined ^ (joined >> np.uint64(29)))


def holds(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether a filter made by ``value_filter`` lets values pass."""
    at = values % np.uint64(FILTER_BITS)
    return (known[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0


def first_in_order(found: np.ndarray, frequent: np.ndarray, factor: int, percent: int) -> np.ndarray:
    """The first shingles, enough that a document that agrees in ``percent`` has its share of them in common."""
    count = len(found) + (-percent * len(found)) // 100 + max(1, len(found) // SHINGLES_PER_KEY)
    return found[np.lexsort((found * np.uint64(factor), frequent))[:count]]


def lists(arrays: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    ends = np.concatenate([[0], np.cumsum([len(a) for a in arrays])])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*arrays, np.empty(0, arrays[0].dtype if arrays else np.int64)]), kind))


def set_id(found: np.ndarray) -> int:
    """A 64-bit name for a set of shingles."""
    return xxhash.xxh64_intdigest(found.tobytes(), SEED) - (1 << 63)


def early_shingles(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task function: of each text, the shingles among the first of all shingles."""
    last = np.uint64(int(LOOKED_AT * 2 ** 64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s[s < last].view(np.int64) for s in (shingles(t.as_py(), words) for t in batch.column(0))]
            yield pa.RecordBatch.from_arrays([lists(found, pa.int64())], ["shingles"])

    return run


def marked(words: int, percent: int, frequent: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task function: ``(doc_id, text)`` to its set's name and size and the keys to join on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        late = np.frombuffer(frequent, np.uint8)
        for batch in batches:
            sets = [shingles(t.as_py(), words) for t in batch.column(1)]
            keys = [first_in_order(s, holds(late, s), ORDERS[0], percent).view(np.int64) if len(s) else s.view(np.int64) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([set_id(s) if len(s) else None for s in sets], pa.int64()),
                 pa.array([len(s) for s in sets], pa.int64()), lists(keys, pa.int64())],
                ["doc_id", "set_id", "n_shingles", "keys"])

    return run


def wanted_sets(words: int, percent: int, frequent: bytes, wanted: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task function: the sets that the filter ``wanted`` lets pass, each once in a task.

    With them go the keys under the other orders, shortened to 32 bits.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        late, asked, seen = np.frombuffer(frequent, np.uint8), np.frombuffer(wanted, np.uint8), set()
        for batch in batches:
            names, sets, others = [], [], ([], [])
            for text in batch.column(0):
                found = shingles(text.as_py(), words)
                name = set_id(found)
                if not len(found) or name in seen or not holds(asked, np.array([name]).view(np.uint64))[0]:
                    continue
                seen.add(name)
                names.append(name)
                sets.append(found.view(np.int64))
                for keys, factor in zip(others, ORDERS[1:]):
                    keys.append(first_in_order(found, holds(late, found), factor, percent).astype(np.uint32).view(np.int32))
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.int64()), lists(sets, pa.int64()), *(lists(keys, pa.int32()) for keys in others)],
                ["set_id", "shingles", "second", "third"])

    return run


def agreeing(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs (src, dst)`` that share keys under all orders and then agree in full."""
    def with_columns(rows: DataFrame, *columns: str) -> DataFrame:
        for end in ("src", "dst"):
            rows = rows.join(sets.select(F.col("set_id").alias(end), *[F.col(c).alias(f"{end}_{c}") for c in columns]), end)
        return rows

    near = with_columns(pairs, "second", "third").where(
        F.arrays_overlap("src_second", "dst_second") & F.arrays_overlap("src_third", "dst_third")).select("src", "dst")
    both = F.size(F.array_intersect("src_shingles", "dst_shingles")).cast("long")
    either = F.size("src_shingles") + F.size("dst_shingles") - both
    return with_columns(near, "shingles").where(100 * both >= percent * either).select("src", "dst")


def enough_keys(percent: int) -> Column:
    """How many ``keys`` two documents of ``size`` and ``other_size`` shingles have in common at least.

    Shingles that both have are keys of both, or come after the keys of one of them.
    """
    def after_keys(size: Column) -> Column:
        return F.ceil(percent * size / 100) - F.greatest(F.lit(1), F.floor(size / SHINGLES_PER_KEY))

    sizes = F.col("size"), F.col("other_size")
    return F.ceil(percent * (sizes[0] + sizes[1]) / (100 + percent)) - F.greatest(*map(after_keys, sizes))


def common_keys(rows: DataFrame, others: DataFrame, percent: int, which: Column | None = None) -> DataFrame:
    """``(src, dst, keys, enough)``: pairs of sets of different components that are alike in size."""
    fits = ((100 * F.least("size", "other_size") >= percent * F.greatest("size", "other_size"))
            & (F.col("component") != F.col("other_component")))
    return (rows.join(others, "key").where(fits if which is None else fits & which)
                .groupBy(F.least("set_id", "other").alias("src"), F.greatest("set_id", "other").alias("dst"))
                .agg(F.count(F.lit(1)).alias("keys"), F.max(enough_keys(percent)).alias("enough")))


def around_centres(rows: DataFrame) -> DataFrame:
    """``(set_id, component, size, centre)``: the centre of each key that a set in ``rows`` has.

    It is the set that has most of these keys for its size, so near copies of one text mostly get the same one.
    """
    most = rows.groupBy("set_id").agg((-F.count(F.lit(1)) / F.max("size")).alias("most"))
    centres = rows.join(most, "set_id").groupBy("key").agg(F.min(F.struct("most", "set_id")).alias("first"))
    return rows.join(centres, "key").select("set_id", "component", "size", F.col("first.set_id").alias("centre")).distinct()


def differences(near: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``near`` with ``apart``, the shingles that only the set or only its centre has, and whether they link (``close``)."""
    whole = sets.select("set_id", "shingles")
    centres = sets.select(F.col("set_id").alias("centre"), F.col("shingles").alias("others"))
    apart = F.concat(F.array_except("shingles", "others"), F.array_except("others", "shingles"))
    rows = near.join(whole, "set_id").join(centres, "centre").select(*near.columns, F.size("others").alias("centre_size"), apart.alias("apart"))
    return rows.withColumn("close", (100 + percent) * F.size("apart") <= (100 - percent) * (F.col("size") + F.col("centre_size")))


def alike_in_differences(rows: DataFrame, percent: int) -> DataFrame:
    """``(src, dst)``: pairs of sets with one centre that may link, unless both link to the centre.

    ``rows`` come from ``differences``. Two sets differ in all shingles before the first that they have
    in common there, and in as many after it as one has more than the other. A pair that has none in
    common links only if both are close to the centre.
    """
    each = rows.select("centre", "set_id", "component", "size", "centre_size", "close", F.size("apart").alias("n"), F.explode("apart").alias("key"))
    each = each.withColumn("sets", F.count(F.lit(1)).over(Window.partitionBy("centre", "key")))
    in_order = Window.partitionBy("centre", "set_id").orderBy("sets", "key")
    placed = each.withColumn("place", F.row_number().over(in_order) - 1).where("sets > 1")
    # The set that is close, or else the one with fewer differences, needs the fewest keys.
    few = F.when(F.col("close"), (100 + percent) * (2 * F.col("place") - F.col("n")) < (100 - percent) * (F.col("size") - F.col("centre_size"))
                 ).otherwise(2 * percent * F.col("place") <= (100 - percent) * F.col("size"))
    far = ~F.col("close") & (percent * F.col("place") <= (100 - percent) * F.col("size"))
    others = placed.where(far).select("centre", "key", *[F.col(c).alias(f"other_{c}") for c in ("set_id", "component", "size", "n", "place")])
    after = F.col("n") - F.col("place") - (F.col("other_n") - F.col("other_place"))
    fits = ((F.col("component") != F.col("other_component"))
            & (F.col("close") | (F.struct("n", "set_id") < F.struct("other_n", "other_set_id")))
            & ((100 + percent) * (F.col("place") + F.col("other_place") + F.abs(after)) <= (100 - percent) * (F.col("size") + F.col("other_size"))))
    return (placed.where(few).join(others, ["centre", "key"]).where(fits)
                  .select(F.least("set_id", "other_set_id").alias("src"), F.greatest("set_id", "other_set_id").alias("dst")).distinct())


def linked_sets(keys: DataFrame, fetch: Callable[[DataFrame], DataFrame], percent: int, crowd: int = CROWD) -> DataFrame:
    """``(set_id, component)`` of all sets that link to another.

    ``keys`` are rows ``(key, set_id, size)``; ``fetch`` gets the sets that a column ``set_id`` names.
    """
    def ends(pairs: DataFrame) -> DataFrame:
        return pairs.select(F.explode(F.array("src", "dst")).alias("set_id"))

    def components(found: DataFrame) -> DataFrame:
        return connected_components(found).select(F.col("node").alias("set_id"), "component")

    def as_others(rows: DataFrame) -> DataFrame:
        return rows.select("key", F.col("set_id").alias("other"), F.col("size").alias("other_size"), F.col("component").alias("other_component"))

    rows = keys.withColumn("component", F.col("set_id"))
    lot = F.xxhash64("other", F.pmod("key", F.lit(CENTRES)))
    centres = as_others(rows).groupBy("key").agg(F.min_by(F.struct("other", "other_size", "other_component"), lot).alias("one"))
    # A centre is that of some keys only; what few common keys miss here is found below.
    pairs = common_keys(rows, centres.select("key", "one.*"), percent).where(2 * CENTRES * F.col("keys") >= F.col("enough"))
    pairs = stored(pairs.select("src", "dst"), "pairs")
    first = stored(agreeing(pairs, fetch(ends(pairs)), percent), "links")
    named = keys.join(components(first), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    split = named.groupBy("key").agg(F.min("component").alias("a"), F.max("component").alias("b"), F.count(F.lit(1)).alias("sets")).where("a < b")
    rows = stored(named.join(split.select("key", "sets"), "key"), "split-keys")

    # Sets that share a crowded key share its centre; the others have all common keys among the rest.
    few = rows.where(F.col("sets") <= crowd)
    pairs = common_keys(few, as_others(few), percent, F.col("set_id") < F.col("other")).where(F.col("keys") >= F.col("enough"))
    pairs = stored(pairs.select("src", "dst"), "pairs")
    near = stored(around_centres(rows.where(F.col("sets") > crowd)), "near-centres")
    sets = fetch(ends(pairs).union(near.select(F.explode(F.array("set_id", "centre")))))
    apart = stored(differences(near, sets, percent), "differences")
    to_centre = apart.where(F.col("close") & (F.col("set_id") != F.col("centre"))).select(F.col("set_id").alias("src"), F.col("centre").alias("dst"))
    rest = stored(agreeing(pairs.union(alike_in_differences(apart, percent)).distinct(), sets, percent), "links")
    return components(first.unionByName(to_centre).unionByName(rest))


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80, frequent: int = FREQUENT,
                      crowd: int = CROWD) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` per row of ``docs``.

    Two documents link if the shingles of ``words`` words that both have are at least ``percent`` of
    those that either has. ``component_id`` is the smallest id that links lead to, the document's own
    included. A text with fewer words is one shingle; a null, empty or blank one has none and links
    with nothing. Repeated rows link like other copies. Rows with a null id take part; a component
    of such rows only has a null ``component_id``. Other columns are ignored.
    """
    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    early = slim.select("text").mapInArrow(early_shingles(words), "shingles array<long>")
    many = early.select(F.explode("shingles").alias("shingle")).groupBy("shingle").count().where(F.col("count") >= frequent)
    late = value_filter(many, "shingle", FILTER_BITS)
    marks = stored(slim.mapInArrow(marked(words, percent, late), "doc_id long, set_id long, n_shingles long, keys array<long>"), "shingle-keys")
    keyed = marks.select("set_id", F.col("n_shingles").alias("size"), F.explode("keys").alias("key"))
    of_key = Window.partitionBy("key")
    shared = keyed.withColumn("a", F.min("set_id").over(of_key)).withColumn("b", F.max("set_id").over(of_key)).where("a < b")
    keys = stored(shared.select("key", "set_id", "size").distinct(), "shared-keys")

    def fetch(asked: DataFrame) -> DataFrame:
        run = wanted_sets(words, percent, late, value_filter(asked, "set_id", FILTER_BITS))
        sets = slim.select("text").mapInArrow(run, "set_id long, shingles array<long>, second array<int>, third array<int>")
        return stored(sets.dropDuplicates(["set_id"]), "shingle-sets")

    groups = linked_sets(keys, fetch, percent, crowd)
    named = (marks.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first"))
                  .join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id")))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    ids = named.join(smallest, "component").select("set_id", "component_id")
    return marks.join(ids, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def similar_text_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that agree in four fifths of their five-word shingles."""
    return similar_documents(read(spark, data_dir, "documents"))

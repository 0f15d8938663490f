"""What conversations have in common at their start: a prefix tree with sums over its subtrees.

A node of the tree is a sequence of turns with which at least one conversation starts. Sharing the
start of conversations (in a cache, or in packed training rows) saves the text of a node once for
every conversation but the first that passes it.

Sums over subtrees come from an Euler tour: every node is an arc into its subtree and an arc out of
it, and a subtree is the stretch of the tour between the two. The tour is a linked list over all
tasks. To find running sums along it, rounds take out arcs that aren't neighbours, a third of the
list at a time, until a short list is left; then they are put back in reverse order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.shared import running_total, stored
from contrail.session import fresh_folder

# Turn numbers that share a sort of their own, so a conversation of any length is no single task.
TURNS_PER_SHARD = 4_096
# Groups into which the children of one node are dealt to be put in a row.
SIBLING_SHARDS = 1_024
# Ids of conversations that one string holds while they are hashed.
IDS_PER_CHUNK = 256
# Arcs that are left when the rest of the tour is followed in one task.
SHORT_TOUR = 10_000
# Stands for "no arc" before the first and after the last one.
END = -1

NO_IDS = hashlib.sha256(b"").hexdigest()


def _digest(*parts: Column) -> Column:
    """96 bits of a hash as a whole number that can be summed over a billion rows."""
    text = F.md5(F.concat(*parts))
    high, low = (F.conv(F.substring(text, i, 12), 16, 10).cast("decimal(15,0)") for i in (1, 13))
    return high * F.lit(1 << 48).cast("decimal(15,0)") + low


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """``(conv_id, depth, prefix, parent, chars)`` for every turn: its place, the identity of the
    conversation up to and before it, and the characters of its text.

    Turns are ordered by ``turn``, null first, and those of one number by a hash of what they say.
    A prefix is the sum of hashes of its turns, each taken together with its place.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    said = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    slim = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").alias("turn"),
        F.floor(F.col("turn") / TURNS_PER_SHARD).alias("shard"),
        F.sha2(said, 256).alias("said"), F.length(text).cast("long").alias("chars"))
    placed = running_total(slim, ["conv_id"], "shard", ["turn", "said"], F.lit(1), "depth")
    hashed = placed.withColumn("own", _digest(F.col("depth").cast("string"), F.lit(":"), F.col("said")))
    summed = running_total(hashed, ["conv_id"], "shard", ["depth"], F.col("own"), "parent")
    return summed.select("conv_id", (F.col("depth") + 1).cast("long").alias("depth"),
                         (F.col("parent") + F.col("own")).cast("decimal(38,0)").alias("prefix"),
                         F.col("parent").cast("decimal(38,0)").alias("parent"), "chars")


def hashed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each node; rows ``(depth, prefix, ids)`` come sorted."""
    node, digest = None, None

    def row():
        return pa.RecordBatch.from_arrays(
            [pa.array([node[0]], pa.int64()), pa.array([node[1]], pa.decimal128(38, 0)), pa.array([digest.hexdigest()])],
            ["depth", "prefix", "ends_sha256"])

    for batch in batches:
        for depth, prefix, ids in zip(*(column.to_pylist() for column in batch.columns[:3])):
            if (depth, prefix) == node:
                digest.update(b"," + ids.encode())
                continue
            if node is not None:
                yield row()
            node, digest = (depth, prefix), hashlib.sha256(ids.encode())
    if node is not None:
        yield row()


def ending_conversations(members: DataFrame) -> DataFrame:
    """``(depth, prefix, ends_sha256)``: which conversations end at a node, for nodes where any do."""
    last = members.groupBy("conv_id").agg(F.max(F.struct("depth", "prefix")).alias("end"))
    chunks = (last.groupBy("end.depth", "end.prefix", F.floor(F.col("conv_id") / IDS_PER_CHUNK).alias("chunk"))
                  .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    ordered = chunks.repartition("depth", "prefix").sortWithinPartitions("depth", "prefix", "chunk")
    return ordered.select("depth", "prefix", "ids").mapInArrow(
        hashed_ids, "depth long, prefix decimal(38,0), ends_sha256 string")


def siblings(nodes: DataFrame) -> DataFrame:
    """``(node, sibling)``: the next child of the same parent, ``END`` for the last one.

    Children are linked within shards, and each shard to the next one of its parent, so a node may
    have any number of children.
    """
    children = nodes.where("parent_node is not null").select(
        "node", "parent_node", F.pmod(F.xxhash64("node"), F.lit(SIBLING_SHARDS)).alias("shard"))
    shards = children.groupBy("parent_node", "shard").agg(F.min("node").alias("first"))
    after = shards.select("parent_node", "shard", F.lead("first", 1, END).over(
        Window.partitionBy("parent_node").orderBy("shard")).alias("after"))
    within = children.withColumn("sibling", F.lead("node").over(
        Window.partitionBy("parent_node", "shard").orderBy("node")))
    return within.join(after, ["parent_node", "shard"]).select("node", F.coalesce("sibling", "after").alias("sibling"))


def tour(nodes: DataFrame) -> DataFrame:
    """The Euler tour as ``(arc, next, leaves, saved)``; node ``n`` has the arcs ``2n`` in and ``2n+1`` out."""
    shard = F.pmod(F.xxhash64("node"), F.lit(SIBLING_SHARDS))
    first = (nodes.where("parent_node is not null").groupBy(F.col("parent_node").alias("node"))
                  .agg(F.min(F.struct(shard.alias("shard"), "node"))["node"].alias("child")))
    known = nodes.join(first, "node", "left").join(siblings(nodes), "node", "left")
    way_in = F.struct((2 * F.col("node")).alias("arc"),
                      F.coalesce(2 * F.col("child"), 2 * F.col("node") + 1).alias("next"),
                      F.when(F.col("child").isNull(), 1).otherwise(0).cast("long").alias("leaves"),
                      F.col("own_saved").alias("saved"))
    way_out = F.struct((2 * F.col("node") + 1).alias("arc"),
                       F.when(F.col("sibling") != END, 2 * F.col("sibling"))
                        .otherwise(F.coalesce(2 * F.col("parent_node") + 1, F.lit(END))).alias("next"),
                       F.lit(0).cast("long").alias("leaves"), F.lit(0).cast("long").alias("saved"))
    return known.select(F.explode(F.array(way_in, way_out)).alias("a")).select("a.*")


def followed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Running sums along a short list that is in one task as a whole."""
    rows = pd.concat(list(batches) or [pd.DataFrame({"arc": [], "before": [], "next": [], "leaves": [], "saved": []})])
    links = {r.arc: r for r in rows.itertuples()}
    at = next((r.arc for r in links.values() if r.before == END), END)
    leaves = saved = 0
    out = []
    while at != END:
        row = links[at]
        leaves, saved, at = leaves + row.leaves, saved + row.saved, row.next
        out.append((row.arc, leaves, saved))
    yield pd.DataFrame(out, columns=["arc", "leaves", "saved"])


def running_sums(arcs: DataFrame, short: int = SHORT_TOUR) -> DataFrame:
    """``(arc, leaves, saved)``: sums over the list ``(arc, next, leaves, saved)`` up to each arc.

    A round takes out the arcs whose random number is above those of both neighbours. What an arc
    carries, the sums since the arc before it, goes to the one after it. Each arc that was taken out
    then gets its place back from the arc before it.
    """
    spark = arcs.sparkSession
    back = arcs.where(F.col("next") != END).select(F.col("next").alias("arc"), F.col("arc").alias("before"))
    left = stored(arcs.join(back, "arc", "left").select(
        "arc", F.coalesce("before", F.lit(END)).alias("before"), "next", "leaves", "saved"), "tour")
    out = []
    while left.count() > short:
        lot = {c: F.when(F.col(c) == END, F.lit(None)).otherwise(F.xxhash64(c, F.lit(len(out)))) for c in ("arc", "before", "next")}
        goes = F.coalesce((lot["arc"] > lot["before"]) & (lot["arc"] > lot["next"]), F.lit(False))
        marked = stored(left.withColumn("goes", goes), "tour")
        gone = marked.where("goes")
        none = F.lit(None).cast("long")
        news = gone.select(F.explode(F.array(
            F.struct(F.col("before").alias("arc"), none.alias("before"), F.col("next").alias("next"),
                     F.lit(0).cast("long").alias("leaves"), F.lit(0).cast("long").alias("saved")),
            F.struct(F.col("next").alias("arc"), F.col("before").alias("before"), none.alias("next"),
                     F.col("leaves").alias("leaves"), F.col("saved").alias("saved")))).alias("a")).select("a.*", F.lit(True).alias("new"))
        told = marked.where("not goes").drop("goes").withColumn("new", F.lit(False)).unionByName(news)
        newest = {c: F.coalesce(F.max(F.when(F.col("new"), F.col(c))), F.max(F.when(~F.col("new"), F.col(c)))) for c in ("before", "next")}
        left = told.groupBy("arc").agg(newest["before"].alias("before"), newest["next"].alias("next"),
                                       F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
        left = stored(left, "tour")
        out.append(gone)
    kind = "arc long, leaves long, saved long"
    folder = fresh_folder(spark, "tour-sums")
    left.repartition(1).mapInPandas(followed, kind).write.parquet(f"{folder}/part=0")
    for i, gone in reversed(list(enumerate(out, 1))):
        placed = spark.read.schema(kind).parquet(folder).select(
            F.col("arc").alias("before"), F.col("leaves").alias("_leaves"), F.col("saved").alias("_saved"))
        again = gone.join(placed, "before").select("arc", (F.col("leaves") + F.col("_leaves")).alias("leaves"),
                                                   (F.col("saved") + F.col("_saved")).alias("saved"))
        again.write.parquet(f"{folder}/part={i}")
    return spark.read.schema(kind).parquet(folder)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, short: int = SHORT_TOUR) -> DataFrame:
    """One row per node of the prefix tree of conversations ``(conv_id, turn, role, text)``.

    A node is named by ``depth``, its number of turns, and ``conv_id``, the smallest id of a
    conversation that starts with it. ``n_convs`` conversations do, ``n_children`` nodes continue
    it, ``n_leaves`` nodes below it (or itself) have no continuation, and ``saved_tokens`` sums over
    its subtree the characters of each node's last text, once for every conversation but the first.
    ``ends_sha256`` hashes the ascending ids of the conversations that end here.

    ``conversations`` may name ids that take part without a turn. Rows without an id take no part; a
    null role or text is empty; a repeated row is a turn of its own; other columns are ignored. No
    conversations give no rows.
    """
    prefixes = stored(turn_prefixes(turns), "turn-prefixes")
    ids = prefixes.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")))
    no_prefix = F.lit(0).cast("decimal(38,0)")
    roots = ids.distinct().select("conv_id", F.lit(0).cast("long").alias("depth"), no_prefix.alias("prefix"),
                                  F.lit(None).cast("decimal(38,0)").alias("parent"), F.lit(0).cast("long").alias("chars"))
    members = prefixes.unionByName(roots)
    found = members.groupBy("depth", "prefix").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("parent").alias("parent"),
        F.max("chars").alias("chars"))
    named = stored(found.withColumn("node", F.monotonically_increasing_id()), "trie-nodes")
    parents = named.select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("parent"),
                           F.col("node").alias("parent_node"), F.col("conv_id").alias("parent_conv_id"))
    own_saved = (F.col("n_convs") - 1) * F.col("chars")
    nodes = stored(named.join(parents, ["depth", "parent"], "left").withColumn("own_saved", own_saved), "trie-nodes")
    sums = running_sums(tour(nodes), short)
    way_out = F.col("arc") % 2 == 1
    spans = sums.groupBy(F.shiftright("arc", 1).alias("node")).agg(*[
        (F.max(F.when(way_out, F.col(c))) - F.max(F.when(~way_out, F.col(c)))).alias(c) for c in ("leaves", "saved")])
    children = (nodes.where("parent_node is not null").groupBy(F.col("parent_node").alias("node"))
                     .agg(F.count(F.lit(1)).alias("n_children")))
    whole = (nodes.join(spans, "node").join(children, "node", "left")
                  .join(ending_conversations(members), ["depth", "prefix"], "left"))
    n_children = F.coalesce("n_children", F.lit(0))
    # The arc into a node counts for the node itself; the difference leaves it out.
    return whole.select("conv_id", "depth", "parent_conv_id", "n_convs", n_children.alias("n_children"),
                        (F.col("leaves") + (n_children == 0).cast("long")).alias("n_leaves"),
                        (F.col("saved") + F.col("own_saved")).alias("saved_tokens"),
                        F.coalesce("ends_sha256", F.lit(NO_IDS)).alias("ends_sha256"))

"""Graph analytics on the cascade graph: airports as nodes, cascade links as weighted edges.

All three algorithms iterate DataFrame joins and aggregations; every round is checkpointed to
the session's checkpoint directory so the lineage stays short and a lost executor only redoes
the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators.cascades import cascade_link_counts


def cascade_graph(link_counts: DataFrame) -> DataFrame:
    """Directed weighted edges ``(src, dst, weight)``: link counts summed over the years."""
    return (link_counts.groupBy(F.col("origin").alias("src"), F.col("dest").alias("dst"))
                       .agg(F.sum("cascades").cast("double").alias("weight")))


def graph_nodes(edges: DataFrame) -> DataFrame:
    return (edges.select(F.col("src").alias("node"))
                 .union(edges.select(F.col("dst").alias("node"))).distinct())


# Name of the extra row that carries the rank mass of nodes without out-edges.
_DANGLING = "\u0000dangling"


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-9,
             steps_per_check: int = 10) -> DataFrame:
    """Weighted PageRank ``(node, rank)``; ranks sum to 1, dangling mass spreads over all nodes.

    r(v) = (1-d)/N + d * (sum over u->v of r(u) w(u,v)/W(u) + D/N), with D the total rank of
    nodes without out-edges. D travels as one extra row of the rank table, and the edge table is
    extended so that one join and one aggregation per step yield both the new ranks and the new
    D: every node gets d/N of D, and each node passes d * r(u) * (share of its out-weight going
    to dangling nodes) to D. After every ``steps_per_check`` steps the ranks are checkpointed and
    the last step's total absolute change is compared with ``tol``.
    """
    nodes = graph_nodes(edges).checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("_w"))
    dangling = nodes.join(out_w.withColumnRenamed("src", "node"), "node", "left_anti").checkpoint()
    n_dangling = dangling.count()
    share = (edges.join(out_w, "src")
                  .select("src", "dst", (damping * F.col("weight") / F.col("_w")).alias("p")))
    to_dangling = (share.join(dangling.withColumnRenamed("node", "dst"), "dst")
                        .groupBy("src").agg(F.sum("p").alias("p"))
                        .select("src", F.lit(_DANGLING).alias("dst"), "p"))
    spread = nodes.select(F.lit(_DANGLING).alias("src"), F.col("node").alias("dst"),
                          F.lit(damping / n).alias("p"))
    keep = [(_DANGLING, _DANGLING, damping * n_dangling / n)]
    spark = edges.sparkSession
    aug = (share.unionByName(to_dangling).unionByName(spread)
                .unionByName(spark.createDataFrame(keep, "src string, dst string, p double"))
                .checkpoint())
    consts = (nodes.select("node", F.lit((1.0 - damping) / n).alias("c"))
                   .unionByName(spark.createDataFrame([(_DANGLING, (1.0 - damping) * n_dangling / n)],
                                                      "node string, c double"))
                   .checkpoint())

    def step(ranks: DataFrame, keep_old: bool = False) -> DataFrame:
        flow = (aug.join(ranks.withColumnRenamed("node", "src"), "src")
                   .select(F.col("dst").alias("node"), (F.col("rank") * F.col("p")).alias("c")))
        parts, total = flow.unionByName(consts), [F.sum("c").alias("rank")]
        if keep_old:
            own = ranks.select("node", F.lit(0.0).alias("c"), F.col("rank").alias("old"))
            parts, total = parts.withColumn("old", F.lit(None).cast("double")).unionByName(own), [*total, F.max("old").alias("old")]
        return parts.groupBy("node").agg(*total)

    start = nodes.select("node", F.lit(1.0 / n).alias("rank"))
    ranks = start.unionByName(
        spark.createDataFrame([(_DANGLING, float(n_dangling) / n)], "node string, rank double")).checkpoint()
    while True:
        for _ in range(steps_per_check - 1):
            ranks = step(ranks)
        ranks = step(ranks, keep_old=True).checkpoint()
        change = (ranks.where(F.col("node") != _DANGLING)
                       .agg(F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0])
        ranks = ranks.drop("old")
        if change < tol:
            break
    return ranks.where(F.col("node") != _DANGLING)


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component, size)``: component = smallest node id reachable ignoring direction.

    Edges are rewired towards the smallest node each node knows, in two alternating steps: a node
    hands its larger neighbours to the smallest one, then its smaller neighbours. Long chains
    shorten by a factor each round, so the rounds grow with the logarithm of the graph's size. The
    loop ends when a round leaves the edges as they were: every node then points at its component.
    Each round is checkpointed.
    """
    links = (edges.where(F.col("src") != F.col("dst"))
                  .select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
                  .distinct().checkpoint())
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = (both.where(F.col("v") > F.col("u")).join(low, "u")
                      .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        low = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = (larger.join(low, "u").where(F.col("v") != F.col("m"))
                         .select(F.col("v").alias("u"), F.col("m").alias("v")))
        links = smaller.unionByName(low.select("u", F.col("m").alias("v"))).distinct().checkpoint()
    labels = (graph_nodes(edges).join(links.select(F.col("u").alias("node"), "v"), "node", "left")
                                .select("node", F.coalesce("v", "node").alias("component")))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("node", "component", "size")


def reachability(edges: DataFrame) -> DataFrame:
    """``(source, target, hops)`` for every target reachable from a distinct source.

    Breadth-first expansion from all sources at once: each round extends only the pairs found in
    the previous round by one edge and keeps pairs not seen before, so each pair is produced at
    its shortest hop count.
    """
    links = edges.select("src", "dst").distinct().checkpoint()
    reached = (links.where(F.col("src") != F.col("dst"))
                    .select(F.col("src").alias("source"), F.col("dst").alias("target"), F.lit(1).alias("hops"))
                    .checkpoint())
    frontier = reached
    hops = 1
    while True:
        hops += 1
        step = (frontier.join(links, frontier["target"] == links["src"])
                        .select("source", F.col("dst").alias("target"))
                        .where(F.col("source") != F.col("target")).distinct())
        new = (step.join(reached.select("source", "target"), ["source", "target"], "left_anti")
                   .withColumn("hops", F.lit(hops)).checkpoint())
        if new.limit(1).count() == 0:
            break
        reached = reached.unionByName(new).checkpoint()
        frontier = new
    return reached


def cascade_graph_from(cascades: DataFrame) -> DataFrame:
    return cascade_graph(cascade_link_counts(cascades))


def components_by_year(link_counts: DataFrame) -> DataFrame:
    """``(year, node, component, size)``: connected components of each year's cascade graph.

    One search runs over all years at once: nodes are (year, airport) pairs and edges
    never cross years, so each year's components come out separately in the same rounds.
    """
    keyed = link_counts.select(
        F.concat_ws("\u0001", F.col("year").cast("string"), F.col("origin")).alias("src"),
        F.concat_ws("\u0001", F.col("year").cast("string"), F.col("dest")).alias("dst"),
        F.col("cascades").cast("double").alias("weight"))
    comps = connected_components(keyed)
    node, comp = F.split(F.col("node"), "\u0001"), F.split(F.col("component"), "\u0001")
    return comps.select(node.getItem(0).cast("int").alias("year"), node.getItem(1).alias("node"),
                        comp.getItem(1).alias("component"), "size")

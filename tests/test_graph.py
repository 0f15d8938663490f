"""Cascade-graph algorithms against brute-force Python versions on small made-up graphs."""

from __future__ import annotations

from collections import deque

import numpy as np
import pytest

from contrail.operators.graph import cascade_graph_from, connected_components, pagerank, reachability
from contrail.operators.cascades import cascading_delays
from contrail.operators.enrich import enrich_flights
from contrail.sources.tables import read_airports, read_flights, read_planes
from conftest import data_dir

# Made-up graph: a weighted cycle, a self-loop, a dangling node (E) and a separate pair (X, Y).
EDGES = [("A", "B", 2.0), ("B", "C", 1.0), ("C", "A", 1.0), ("C", "D", 3.0), ("D", "D", 1.0),
         ("B", "E", 1.0), ("X", "Y", 5.0)]


def brute_pagerank(edges, d=0.85):
    nodes = sorted({e[0] for e in edges} | {e[1] for e in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for s, t, w in edges:
        m[idx[t], idx[s]] += w
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = r[out == 0].sum()
        contrib = m @ np.where(out > 0, r / np.where(out > 0, out, 1), 0)
        r = (1 - d) / n + d * (contrib + dangling / n)
    return dict(zip(nodes, r))


def brute_components(edges):
    adj = {}
    for s, t, _ in edges:
        adj.setdefault(s, set()).add(t)
        adj.setdefault(t, set()).add(s)
    comp = {}
    for n in adj:
        if n in comp:
            continue
        seen, todo = {n}, [n]
        while todo:
            for m in adj[todo.pop()]:
                if m not in seen:
                    seen.add(m)
                    todo.append(m)
        for m in seen:
            comp[m] = (min(seen), len(seen))
    return comp


def brute_reach(edges):
    adj = {}
    for s, t, _ in edges:
        adj.setdefault(s, set()).add(t)
    out = {}
    for src in {e[0] for e in edges} | {e[1] for e in edges}:
        dist, todo = {src: 0}, deque([src])
        while todo:
            u = todo.popleft()
            for v in adj.get(u, ()):
                if v not in dist:
                    dist[v] = dist[u] + 1
                    todo.append(v)
        for t, h in dist.items():
            if t != src:
                out[(src, t)] = h
    return out


@pytest.fixture(scope="module")
def small(spark):
    return spark.createDataFrame(EDGES, "src string, dst string, weight double")


@pytest.fixture(scope="module")
def real_edges(spark):
    folder = data_dir("sf0.001")
    enriched = enrich_flights(read_flights(spark, folder), read_planes(spark, folder), read_airports(spark, folder))
    edges = cascade_graph_from(cascading_delays(enriched)).cache()
    return edges, [(r.src, r.dst, r.weight) for r in edges.collect()]


def test_pagerank_small(small):
    got = {r.node: r.rank for r in pagerank(small).collect()}
    want = brute_pagerank(EDGES)
    assert got.keys() == want.keys()
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for k in want:
        assert abs(got[k] - want[k]) < 1e-8


def test_components_small(small):
    got = {r.node: (r.component, r["size"]) for r in connected_components(small).collect()}
    assert got == brute_components(EDGES)


def test_reach_small(small):
    got = {(r.source, r.target): r.hops for r in reachability(small).collect()}
    assert got == brute_reach(EDGES)


def test_on_cascade_graph(real_edges):
    edges, local = real_edges
    got = {r.node: r.rank for r in pagerank(edges).collect()}
    want = brute_pagerank(local)
    assert max(abs(got[k] - want[k]) for k in want) < 1e-8
    assert {r.node: (r.component, r["size"]) for r in connected_components(edges).collect()} == brute_components(local)
    assert {(r.source, r.target): r.hops for r in reachability(edges).collect()} == brute_reach(local)


def test_components_by_year(spark):
    from contrail.operators.graph import components_by_year

    # Made-up link counts: in 2006 A-B-C are linked, in 2007 only A-B; D appears in 2007 alone.
    links = [(2006, "A", "B", 2), (2006, "B", "C", 1), (2007, "A", "B", 1), (2007, "D", "D", 3)]
    df = spark.createDataFrame(links, "year int, origin string, dest string, cascades long")
    got = {(r.year, r.node): (r.component, r["size"]) for r in components_by_year(df).collect()}
    want = {}
    for year in (2006, 2007):
        edges = [(o, d, float(c)) for y, o, d, c in links if y == year]
        for node, comp in brute_components(edges).items():
            want[(year, node)] = comp
    assert got == want

"""The source mix against a plain computation of its targets."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from contrail.llm.mixing import mix, mixed_documents, mixed_sources, placed_documents, schedule, source_targets


def plain_targets(sizes, weights=(5, 2, 1), most=3):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, total = {}, sum(sizes.values())
    while True:
        free = [s for s in order if s not in target]
        left = total - sum(target.values())
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = [s for s in free if share[s] > most * sizes[s]]
        if not over:
            return target | share
        target |= {s: most * sizes[s] for s in over}


def test_targets(spark):
    for sizes in ({"a": 10, "b": 1000, "c": 5, None: 40, "é": 0}, {"x": 7}, {"a": 1, "b": 1, "c": 100_000}, {"a": 0}):
        table = spark.createDataFrame(list(sizes.items()), "source string, size long")
        got = {r.source: r.target for r in source_targets(table).collect()}
        assert got == pytest.approx(plain_targets(sizes))


def test_each_source_gives_its_target(spark, odd_rows, odd_docs, no_docs):
    rows = mixed_sources(odd_docs, block_words=64).collect()
    assert len(rows) == len(odd_rows)
    taken, targets, sizes = Counter(), {}, Counter()
    for r in rows:
        assert 0 <= r.taken <= 3 * r["size"]
        taken[r.source] += r.taken
        sizes[r.source] += r["size"]
        targets[r.source] = r.target
    assert targets == pytest.approx(plain_targets(sizes))
    assert all(taken[s] == int(targets[s] + 1e-6) for s in targets)
    assert sorted(map(str, rows)) == sorted(map(str, mixed_sources(odd_docs, block_words=64).collect()))
    assert mixed_sources(no_docs).count() == 0


def test_sources_lie_evenly_over_the_mix(spark):
    targets = spark.createDataFrame([("a", 5000, 5000.0), ("b", 2500, 2500.0), ("c", 400, 1200.0)],
                                    "source string, source_size long, target double")
    slots = sorted(schedule(targets, block_words=10).collect())
    assert len({r.slot for r in slots}) == len(slots) == 870
    for s, n in (("a", 500), ("b", 250), ("c", 120)):
        at = [i for i, r in enumerate(slots) if r.source == s]
        assert len(at) == n and all(abs(i - (k + 0.5) * 870 / n) < 15 for k, i in enumerate(at))
    uses = Counter((r.source, r.block) for r in slots)
    assert {uses["c", b] for b in range(40)} == {3} and {uses["a", b] for b in range(500)} == {1}


def test_pieces_cover_blocks(spark, odd_docs):
    placed = placed_documents(odd_docs)
    pieces = mix(placed, source_targets(placed), 100).collect()
    words = defaultdict(int)
    for p in pieces:
        words[p.slot] += p.words
    assert max(words.values()) <= 100


def test_documents_of_the_mix(spark, odd_docs):
    mixed = mixed_documents(odd_docs)
    assert mixed.columns == odd_docs.columns
    words = Counter()
    for r in mixed.collect():
        words[r.source] += len(r.text.encode().split())
    want = Counter()
    for r in mixed_sources(odd_docs).collect():
        want[r.source] += r.taken
    assert words == +want

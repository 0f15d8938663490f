"""Vector searches against a scan of all vectors."""

from __future__ import annotations

import numpy as np
import pytest

from contrail.llm import search
from contrail.llm.exact_search import cells, exact_top
from contrail.llm.projected_search import approximate_neighbours, chi_square_quantile, kd_leaves

SCHEMA = "vec_id long, embedding array<float>, score string"


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(5)
    rows = rng.standard_normal((900, 16)).astype(np.float32)
    rows[100:140] = rows[7]
    rows[200] *= 20
    return rows


@pytest.fixture(scope="module")
def table(spark, vectors):
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(2000, None, "x"), (2001, [0.0] * 16, "x"), (2002, [float("nan")] * 16, "x"), (2003, [None] + [1.0] * 15, "x"),
             (2004, [float("inf")] + [1.0] * 15, "x"), (2005, [], "x"), (None, [1.0] * 16, "x"), (2006, [1.0, 2.0], "x")]
    return spark.createDataFrame(rows, SCHEMA)


def plain(ids, rows, query, k):
    scores = rows @ rows[query]
    order = [i for i in np.lexsort((ids, -scores)) if i != query][:k]
    return [(int(ids[i]), float(scores[i])) for i in order]


def answers(found):
    out = {}
    for r in found.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return out


@pytest.mark.parametrize("smallest", [8192, 100])
def test_exact_search_matches_a_scan(spark, table, vectors, smallest, monkeypatch):
    monkeypatch.setattr(search, "SMALLEST_BLOCK", smallest)
    got = answers(exact_top(table, table.where("vec_id % 50 = 0"), k=6))
    whole = np.append(np.floor(64 * vectors.astype(np.float64)), np.zeros((1, 16)), axis=0)
    ids = np.append(np.arange(len(vectors)), 2001)
    assert all(got[q] == plain(ids, whole, q, 6) for q in range(0, 900, 50))
    assert 2000 not in got


def test_approximate_search_finds_nearly_all(spark, table, vectors):
    got = answers(approximate_neighbours(table, table.where("vec_id % 50 = 0"), k=10))
    exact = vectors.astype(np.float64)
    ids = np.arange(len(vectors))
    want = {q: plain(ids, exact, q, 10) for q in range(0, 900, 50)}
    scores = {q: dict(got[q]) for q in want}
    hits = sum(s >= want[q][-1][1] - 1e-9 for q in want for s in scores[q].values())
    assert set(got) == set(want) and hits >= 0.95 * 10 * len(want)
    assert all(s == pytest.approx(exact[i] @ exact[q]) for q in want for i, s in scores[q].items())


def test_fewer_vectors_than_results(spark):
    few = spark.createDataFrame([(i, [float(i), 1.0], "x") for i in range(1, 4)], SCHEMA)
    assert [i for i, _ in answers(approximate_neighbours(few, few, 10))[1]] == [3, 2]
    assert [i for i, _ in answers(exact_top(few, few, 10))[3]] == [2, 1]
    assert exact_top(few.limit(0), few.limit(0)).count() == approximate_neighbours(few.limit(0), few).count() == 0


def test_blocks_are_bounded_whatever_the_vectors():
    assert search.block_number(0, 1) == search.block_number(5000, 768) == 1
    assert search.block_number(60_000, 64) == 8 and search.block_number(1_000_000, 64) == 64
    for longest in (64, 768, 4096, 10**8):
        size = -(-10_000_000 // search.block_number(10_000_000, longest))
        assert size == 1 or size * longest <= search.LARGEST_BLOCK_NUMBERS


def test_parts():
    assert chi_square_quantile(0.95, 12) == pytest.approx(21.026, abs=1e-3)
    points = np.random.default_rng(1).standard_normal((1000, 3))
    leaves = kd_leaves(points, 50)
    assert sorted(np.concatenate(leaves)) == list(range(1000)) and max(map(len, leaves)) <= 50
    values = np.random.default_rng(2).integers(-9, 9, 500).astype(float)
    low, high = cells(values, 4)
    assert (low <= values).all() and (values <= high).all() and len(np.unique(low)) <= 4

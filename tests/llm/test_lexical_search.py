"""Ranked word search against scores of all pairs, computed with Python's whole numbers."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from contrail.llm.lexical_search import best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
A_TO_Z = {c: c + 32 for c in range(65, 91)}
ITEMS = "item_id long, text string, value int, id string"


def words(text):
    return TERM.findall((text or "").translate(A_TO_Z))


def plain_search(docs, items, k):
    counts = [(i, Counter(words(t))) for i, t in docs]
    documents, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    held = Counter(w for _, c in counts for w in c)
    asked = {}
    for i, t in items:
        asked.setdefault(i, set()).update(words(t))
    asked.pop(None, None)
    out = []
    for item, terms in asked.items():
        scores = []
        for doc, c in counts:
            length = 50 + 50 * c.total() * documents // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * held[w] + 1)))
                        * (10 ** 9 * c[w] // (1000 * c[w] + 20 * length)) for w in terms if c[w])
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("k,block_terms", [(50, 1 << 21), (3, 40), (7, 300)])
def test_matches_scores_of_all_pairs(spark, odd_rows, odd_docs, k, block_terms):
    rng = random.Random(4)
    items = [(i, " ".join(rng.choices([f"W{j}" for j in range(400)] + ["çödé", "text"], k=12))) for i in range(25)]
    items += [(3, "w5, w6; a second text of item 3"), (90, None), (91, " .,! "), (92, "nowhere"), (None, "w1 w2 w3"), items[0]]
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in items], ITEMS)
    got = sorted(tuple(r) for r in best_documents(odd_docs, table, k, block_terms).collect())
    assert got == plain_search([(i, t) for i, t, _ in odd_rows], items, k)


def test_empty_tables(spark, no_docs, odd_docs):
    none, one = spark.createDataFrame([], ITEMS), spark.createDataFrame([(1, "w1 w2", 1, "x")], ITEMS)
    assert best_documents(odd_docs, none).count() == 0
    assert best_documents(no_docs, one).count() == 0

"""Length buckets against every choice of boundaries, and batches against their budget."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import numpy as np

from contrail.llm.packing import best_boundaries, packed


def padded(bounds, lengths, counts):
    return sum(c * min(b for b in bounds if b >= n) for n, c in zip(lengths, counts))


def test_boundaries_are_the_best():
    rng = np.random.default_rng(1)
    for _ in range(30):
        lengths = np.sort(rng.choice(np.arange(1, 60), 8, replace=False))
        counts = rng.integers(1, 50, 8)
        for buckets in (1, 2, 3, 8, 12):
            got = best_boundaries(lengths, counts, buckets)
            choices = [(*c, lengths[-1]) for k in range(min(buckets, 8)) for c in combinations(lengths[:-1], k)]
            assert len(got) <= buckets
            assert padded(got, lengths, counts) == min(padded(c, lengths, counts) for c in choices)
    assert best_boundaries(np.array([]), np.array([]), 4) == []


def test_batches(spark, odd_rows, odd_docs, no_docs):
    rows = packed(odd_docs, max_words=1000, buckets=4, batch_words=3000).collect()
    assert sum(r.words for r in rows) == sum(len((t or "").encode().split()) for _, t, _ in odd_rows)
    assert max(r.words for r in rows) <= 1000
    batches, numbers = defaultdict(list), defaultdict(set)
    for r in rows:
        assert r.words <= r.padded_words
        batches[r.padded_words, r.batch].append(r.row)
        numbers[r.padded_words].add(r.batch)
    for (width, batch), own in batches.items():
        full = max(1, 3000 // width)
        assert sorted(own) == list(range(len(own))) and len(own) <= full
        assert len(own) == full or batch == max(numbers[width])
    assert packed(no_docs).count() == 0

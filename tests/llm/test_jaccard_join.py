"""Groups of similar documents against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from contrail.llm import jaccard_join
from contrail.llm.jaccard_join import shingles, similar_documents


def plain_shingles(text, width=5):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def plain_groups(rows):
    """``(id, shingles, smallest id of its group)`` per row, by comparing all pairs."""
    sets = [plain_shingles(t) for _, t in rows]
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                group[root(i)] = root(j)
    smallest = {}
    for i, (doc, _) in enumerate(rows):
        smallest[root(i)] = min(x for x in (smallest.get(root(i)), doc, 1 << 60) if x is not None)
    return sorted((-1 if doc is None else doc, len(sets[i]), smallest[root(i)]) for i, (doc, _) in enumerate(rows))


def changed(rng, text, share):
    """A made-up near copy: each word is replaced with a small chance."""
    return " ".join(w if rng.random() > share else f"x{rng.randrange(9999)}" for w in text.split())


@pytest.mark.parametrize("frequent", [100, 5])
def test_groups_match_all_pairs(spark, odd_rows, frequent):
    rng = random.Random(8)
    passage = " ".join(f"p{i}" for i in range(40))
    rows = [(i, t) for i, t, _ in odd_rows]
    bases = [" ".join(rng.choices([f"w{i}" for i in range(900)], k=rng.choice([4, 12, 60, 200]))) for _ in range(12)]
    rows += [(1000 + i, changed(rng, rng.choice(bases), rng.choice([0, 0.01, 0.03, 0.05]))) for i in range(240)]
    rows += [(2000 + i, f"{passage} {' '.join(rng.choices([f'v{i}' for i in range(900)], k=rng.choice([5, 12, 40])))}") for i in range(120)]
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, set_id string, size int")
    got = sorted((-1 if r.doc_id is None else r.doc_id, r.n_shingles, 1 << 60 if r.component_id is None else r.component_id)
                 for r in similar_documents(table, frequent=frequent).collect())
    assert got == plain_groups(rows)


def edited(rng, words, edits):
    """A made-up form of a text with a number of words replaced by new ones."""
    words = list(words)
    for at in rng.sample(range(len(words)), edits):
        words[at] = f"x{rng.randrange(10 ** 9)}"
    return " ".join(words)


@pytest.mark.parametrize("crowd", [2, 20])
def test_edited_forms_of_one_text_match_all_pairs(spark, crowd):
    rng = random.Random(5)
    base = [f"w{i}" for i in range(100)]
    rows = [(i, edited(rng, base, rng.choice([1, 2, 3, 4, 5]))) for i in range(80)]
    # Forms of forms, which may link to theirs and not to the text that all come from.
    rows += [(100 + i, edited(rng, rng.choice(rows)[1].split(), rng.choice([0, 1, 2]))) for i in range(120)]
    rows += [(300 + i, " ".join(rng.choice(rows)[1].split()[rng.randrange(15):100 - rng.randrange(15)])) for i in range(60)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, similar_documents(table, crowd=crowd).collect())) == plain_groups(rows)


def test_forms_that_hardly_link_are_not_compared_pair_by_pair(spark, monkeypatch):
    made = []

    def counted(step):
        def run(*args):
            pairs = step(*args)
            made.append(pairs.count())
            return pairs
        return run

    for name in ("common_keys", "alike_in_differences"):
        monkeypatch.setattr(jaccard_join, name, counted(getattr(jaccard_join, name)))
    rng = random.Random(6)
    rows = [(i, edited(rng, [f"w{i}" for i in range(150)], 4)) for i in range(300)]
    got = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got)) == plain_groups(rows)
    assert 4 * sum(made) < len(rows) * (len(rows) - 1) / 2


def test_no_documents(spark, no_docs):
    assert similar_documents(no_docs).count() == 0


def test_shingles_follow_case_blanks_and_order():
    assert shingles("A b\tC\n d  e f", 5).tolist() == shingles("a b c d e F", 5).tolist()
    assert len(shingles("a b c d e f", 5)) == 2 and len(shingles("a b", 5)) == 1
    assert shingles("a b", 5).tolist() != shingles("b a", 5).tolist()
    assert shingles("É", 5).tolist() != shingles("é", 5).tolist()
    assert not len(shingles(" \n", 5)) and not len(shingles(None, 5))

"""Near duplicates against a comparison of all pairs."""

from __future__ import annotations

import random

import xxhash

from contrail.llm.simhash import block_masks, close_links, near_duplicates, without_near_duplicates


def plain_fingerprint(text, width=3):
    words = (text or "").encode().lower().split()
    parts = [b" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(marks, distance=3):
    group = {m: m for m in marks}

    def root(m):
        while group[m] != m:
            m = group[m]
        return m

    for a in marks:
        for b in marks:
            if (a ^ b).bit_count() <= distance:
                group[root(a)] = root(b)
    return {m: root(m) for m in marks}


def test_groups_match_all_pairs(spark, odd_rows, odd_docs):
    found = near_duplicates(odd_docs).collect()
    assert len(found) == len(odd_rows)
    marks = {plain_fingerprint(t) for _, t, _ in odd_rows}
    groups = plain_groups(marks)
    smallest = {}
    for i, text, _ in odd_rows:
        g = groups[plain_fingerprint(text)]
        smallest[g] = min(x for x in (smallest.get(g), i, 1 << 60) if x is not None)
    want = sorted((-1 if i is None else i, plain_fingerprint(t), smallest[groups[plain_fingerprint(t)]]) for i, t, _ in odd_rows)
    got = sorted((-1 if r.doc_id is None else r.doc_id, r.fingerprint % 2 ** 64, r.component_id if r.component_id is not None else 1 << 60)
                 for r in found)
    assert got == want


def test_links_connect_what_is_close_also_in_chunks(spark):
    rng = random.Random(1)
    base = [rng.getrandbits(64) for _ in range(4)]
    marks = {b ^ sum({1 << rng.randrange(64) for _ in range(rng.randrange(5))}) for b in base for _ in range(60)}
    signed = [(m - (1 << 64) if m >> 63 else m,) for m in marks]
    table = spark.createDataFrame(signed, "fingerprint long")
    want = plain_groups(marks)
    for chunk in (20_000, 7):
        links = [(r.src % 2 ** 64, r.dst % 2 ** 64) for r in close_links(table, chunk=chunk).collect()]
        assert all((a ^ b).bit_count() <= 3 for a, b in links)
        joined = {m: m for m in marks}
        for a, b in links:
            low, high = sorted((joined[a], joined[b]))
            joined = {m: low if g == high else g for m, g in joined.items()}
        assert len(set(joined.values())) == len(set(want.values()))
        assert all((joined[a] == joined[b]) == (want[a] == want[b]) for a in marks for b in marks)


def test_close_pairs_share_a_choice_of_blocks():
    rng = random.Random(2)
    masks = block_masks(6, 3)
    for _ in range(500):
        a = rng.getrandbits(64)
        b = a ^ sum({1 << rng.randrange(64) for _ in range(3)})
        assert any((a ^ b) & m == 0 for m in masks)


def test_one_document_of_each_group_stays(spark, odd_docs, no_docs):
    kept = without_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert ids.count(3) == 1 and len(ids) == near_duplicates(odd_docs).select("root").distinct().count()
    assert without_near_duplicates(no_docs).count() == 0

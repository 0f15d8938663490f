"""Token counts after edits against encoding the whole text again."""

from __future__ import annotations

import random

from contrail.llm.token_counts import TokenTree, counted, counter, leaves, masking_edits, vocabulary

PIECES = ["ab", "  ", " ", "\n", "don't", " the", "x1", "é", ".", "　", "\x1f", "…", "123", "\r\n"]


def test_random_edits():
    rng, count = random.Random(6), counter(vocabulary())
    for _ in range(300):
        text = "".join(rng.choices(PIECES, k=rng.randrange(1500)))
        assert "".join(leaves(text)) == text
        tree = TokenTree.of(text, count)
        assert tree.total == count(text)
        for _ in range(3):
            cuts = sorted(rng.randrange(len(text) + 1) for _ in range(2 * rng.randrange(4)))
            edits = [(a, b, rng.choice(["", *PIECES])) for a, b in zip(cuts[::2], cuts[1::2])]
            want, at = "", 0
            for a, b, new in edits:
                want, at = want + text[at:a] + new, b
            want += text[at:]
            text, _ = tree.edit(text, edits, count)
            assert text == want and tree.total == count(want) and tree.chars[1] == len(want)


def test_one_edit_encodes_little():
    text = "some words to read " * 2000
    tree = TokenTree.of(text, len)
    assert tree.edit(text, [(20_000, 20_004, "new")], len)[1] < 1200


def test_documents(spark, odd_rows, odd_docs, no_docs):
    count = counter(vocabulary())
    got = sorted((str(r.doc_id), r.tokens, r.tokens_after) for r in counted(odd_docs).collect())
    assert got == sorted((str(i), count(t or ""), count(t or "")) for i, t, _ in odd_rows)
    # Made-up addresses.
    docs = spark.createDataFrame([(1, "write to jo.doe@example.org or 10.0.0.17 now")], "doc_id long, text string")
    row, = counted(docs).collect()
    assert (row.edits, row.tokens_after) == (2, count("write to <email> or <ip> now"))
    assert counted(no_docs).count() == 0


def test_overlapping_addresses_get_one_placeholder():
    """Made-up addresses that are both an e-mail and an IPv4 address in part."""
    def masked(text):
        for start, stop, new in reversed(masking_edits(text)):
            text = text[:start] + new + text[stop:]
        return text

    assert masked("a@1.2.3.4-x") == "<email>"
    assert masked("at 1.2.3.4@example.org, 10.0.0.1 and b@example.org.") == "at <email>, <ip> and <email>."


def test_kept_trees_serve_the_next_edits(spark):
    text = "some words to read " * 500
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    first = counted(docs, lambda t: [(0, 4, "many")] if t else [])
    after = docs.join(first.select("doc_id", "tree"), "doc_id").selectExpr("doc_id", "'many' || substr(text, 5) AS text", "tree")
    rows = {r.doc_id: r for r in counted(after, lambda t: [(5, 10, "")] if t else [], tree="tree").collect()}
    count = counter(vocabulary())
    changed = "many" + text[4:]
    assert (rows[1].tokens, rows[1].tokens_after) == (count(changed), count(changed[:5] + changed[10:]))
    assert rows[1].chars_encoded < 1200 and rows[2].tokens == rows[2].tokens_after == 0

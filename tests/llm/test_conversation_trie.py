"""The prefix tree against one that a few lines of Python build from whole conversations."""

from __future__ import annotations

import hashlib
import random

import pytest

from contrail.llm.conversation_trie import prefix_trie

# The text columns' names also stand in front of columns that the tree has to ignore.
SCHEMA = "conv_id long, turn long, role string, text string, depth string, prefix int, arc string, leaves int"


def plain_trie(conversations):
    """``{(conv_id, depth): rest of the row}`` of ``{conv_id: [(role, text), ...]}``."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    children = {p: [q for q in members if len(q) == len(p) + 1 and q[:-1] == p] for p in members}

    def below(p):
        return [p] + [x for q in children[p] for x in below(q)]

    rows = {}
    for p, ids in members.items():
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(p))
        rows[min(ids), len(p)] = (
            min(members[p[:-1]]) if p else None, len(ids), len(children[p]), sum(not children[q] for q in below(p)),
            sum((len(members[q]) - 1) * len(q[-1][1]) for q in below(p) if q), hashlib.sha256(ends.encode()).hexdigest())
    return rows


@pytest.fixture(scope="module")
def made_up_chats():
    """Made-up chats of few different turns, so that they branch often; one chat has no turns."""
    rng = random.Random(5)
    chats = {i * 7: [(rng.choice(["user", ""]), rng.choice(["a", "bé", "a longer answer 😀", ""])) for _ in range(rng.randrange(0, 7))]
             for i in range(150)}
    same = [("user", "hello")] * 3
    return chats | {5000 + i: same for i in range(600)} | {9000: [("user", "x")] * 40}


def rows_of(chats):
    rng = random.Random(1)
    rows = [(c, 10 * i - 3 if i else None, r or None, t or None, "x", 1, "y", 2) for c, turns in chats.items() for i, (r, t) in enumerate(turns)]
    rows.append((None, 1, "user", "a turn of no conversation", "x", 1, "y", 2))
    return rng.sample(rows, len(rows))


@pytest.mark.parametrize("short", [10_000, 40])
def test_tree_matches_plain_one(spark, made_up_chats, short):
    turns = spark.createDataFrame(rows_of(made_up_chats), SCHEMA)
    ids = spark.createDataFrame([(c, 1) for c in made_up_chats] + [(None, 1)], "conv_id long, depth int")
    got = {(r.conv_id, r.depth): tuple(r)[2:] for r in prefix_trie(turns, ids, short).collect()}
    assert got == plain_trie(made_up_chats)


def test_no_conversations_and_repeated_rows(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
    twice = spark.createDataFrame([(1, 0, "user", "hi")] * 2, "conv_id long, turn long, role string, text string")
    assert sorted(r.depth for r in prefix_trie(twice).collect()) == [0, 1, 2]

"""Rows that every document operator has to cope with. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

# Extra columns named like those that the operators work with.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, doc string, size long, score string, id long"


@pytest.fixture(scope="session")
def odd_rows():
    """Null ids and texts, empty and blank texts, a very long text, repeated rows and a repeated id."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    rows = [(i, " ".join(rng.choices(words, k=rng.randrange(5, 90))), f"s{i % 4}") for i in range(40)]
    rows += [(None, "a text without an id", "s0"), (None, None, None), (50, None, "s1"), (51, "", "s1"),
             (52, " \n\t ", None), (53, " ".join(rng.choices(words, k=30_000)), "s2"), rows[3], rows[3],
             (4, "another text under a used id", "s0"), (54, "Ünï çödé   words\x00 here", "s3")]
    return rows


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), "x", 7, "y", i) for i, t, s in odd_rows], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)

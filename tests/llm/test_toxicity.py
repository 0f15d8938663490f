"""Toxicity scores on held-out documents. Texts are random words; made-up insults mark toxic ones."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from contrail.llm.toxicity import held_out, scorer, train, without_toxic

INSULTS = ["blorg", "snarkel", "grumfit"]


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(9)
    docs, labels = [], []
    for i in range(1500):
        sentences = [" ".join(f"w{rng.randrange(900)}" for _ in range(8)) for _ in range(rng.randrange(1, 30))]
        toxic = i % 5 == 0
        if toxic:
            at = rng.randrange(len(sentences))
            sentences[at] += f" {rng.choice(INSULTS)}{rng.choice(['', 's', 'ish'])}"
        docs.append((i, ". ".join(sentences), "d"))
        labels.append((i, int(toxic)))
    return (spark.createDataFrame(docs, "doc_id long, text string, score string"),
            spark.createDataFrame([*labels, (None, 1), (7, None)], "doc_id long, toxic int"))


def test_held_out_documents_and_their_sentences(corpus):
    docs, labels = corpus
    found = docs.select("doc_id", "text", scorer(train(docs, labels))("text").alias("s")).where(held_out(F.col("doc_id"))).collect()
    right = sum((r.s.score >= 0.5) == (r.doc_id % 5 == 0) for r in found)
    assert len(found) > 200 and right >= 0.97 * len(found)
    for r in found:
        if r.doc_id % 5 == 0 and r.s.score >= 0.5:
            assert any(x in r.text[r.s.worst_start:r.s.worst_end] for x in INSULTS)


def test_odd_rows(spark, corpus, odd_docs, no_docs):
    docs, labels = corpus
    model = train(docs, labels)
    rows = odd_docs.select("text", scorer(model)("text").alias("s")).collect()
    assert len(rows) == odd_docs.count() and all(0 <= r.s.score <= 1 for r in rows)
    assert all(r.s.score == 0 and r.s.worst_start is None for r in rows if not (r.text or "").strip())
    assert without_toxic(odd_docs, labels.limit(0)).count() == odd_docs.count()
    assert without_toxic(no_docs, labels).count() == 0

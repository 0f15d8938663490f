"""The corpus pipeline over tables with nulls and repeated rows."""

from __future__ import annotations

import os

import corpus_pipeline
from contrail.llm.shared import read, stored
from contrail.llm.simhash import near_duplicates


def test_stages(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = first = read(spark, folder, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "stage")
        assert docs.columns == first.columns and 0 < docs.count()
        if name == "near duplicates":
            groups = near_duplicates(docs)
            assert groups.select("root").distinct().count() == docs.count()
    last = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert last.selectExpr("sum(words)").first()[0] == sum(len(r.text.encode().split()) for r in docs.select("text").collect())

"""The corpus pipeline: from raw documents to batches for training.

Each stage takes what its predecessor kept. ``run`` writes every stage's result to the session's
shared folder and reads it back, so a lost executor costs the current stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.line_dedup import without_boilerplate
from contrail.llm.mixing import mixed_documents
from contrail.llm.packing import packed
from contrail.llm.shared import read, stored
from contrail.llm.simhash import without_near_duplicates
from contrail.llm.toxicity import without_toxic


def with_lengths(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, if it has that column, brought up to date with ``text``."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model trained on the labels doesn't find toxic."""
    return without_toxic(docs, read(spark, sf_dir, "labels"))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many sources share."""
    return with_lengths(without_boilerplate(docs).select("doc.*"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources call for."""
    return with_lengths(mixed_documents(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences in batches of similar length."""
    return packed(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

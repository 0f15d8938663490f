"""Toxicity by multiple-instance learning: documents are labelled, sentences are scored.

A document is toxic if any of its sentences is, so its score is the noisy-or of the sentences'
scores. Only document labels are needed to train the sentence model, which then also points out
the sentence at fault. A sentence's features are its distinct words and their stems, hashed. From
a bounded sample of labelled documents, counts select the features that toxic documents use far
more often, and gradient descent fits their weights.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.shared import read, stored

STEM_LENGTHS = (3, 4, 5, 6)
FEATURE_BITS = 18
MAX_FEATURES = 4096
MIN_EVIDENCE = 2.5
SAMPLE_DOCUMENTS = 20_000
STEPS = 400
LEAST_WEIGHT = 0.5
FOLDS = 5
ENDS = re.compile(r"[.!?\n]")
MARKS = ".,;:!?\"'()[]{}<>*_-"
# Words whose features or weights a task remembers at once.
REMEMBERED = 500_000


def features(word: str) -> list[int]:
    """Hashes of a word and of its beginnings, case and punctuation around it ignored."""
    word = word.strip(MARKS).lower()
    parts = [word[:n] for n in STEM_LENGTHS if n <= len(word)]
    return [crc32(x.encode("utf-8", "replace")) >> (32 - FEATURE_BITS) for x in [*parts, f"{word} "]] if word else []


class Remembered(dict):
    """A bounded memo of a function of words."""

    def __init__(self, make):
        self.make = make

    def __missing__(self, word):
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = value = self.make(word)
        return value


@dataclass
class SentenceModel:
    """Weights of the selected features, and the score of a sentence without any."""

    weights: dict[int, float]
    bias: float

    def word_weights(self) -> Remembered:
        return Remembered(lambda word: sum(self.weights.get(f, 0.0) for f in features(word)))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept apart from training: one id in five, by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def feature_counts(labelled: DataFrame) -> DataFrame:
    """``(feature, toxic, clean)``: documents of each label that contain a feature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << FEATURE_BITS), np.int64)
        known = Remembered(features)
        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = {f for word in set(text.split()) for f in known[word]}
                counts[toxic, np.fromiter(found, np.int64, len(found))] += 1
        used = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (used, counts[1, used], counts[0, used])],
                                         ["feature", "toxic", "clean"])

    return (labelled.select("text", "toxic").mapInArrow(run, "feature long, toxic long, clean long")
                    .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def telling_features(labelled: DataFrame) -> list[int]:
    """The features that speak most clearly for toxicity, ``MAX_FEATURES`` at most.

    Evidence is the log of the ratio of document shares, divided by its standard error.
    """
    totals = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return []
    toxic, clean = F.col("toxic") + 0.5, F.col("clean") + 0.5
    ratio = F.log(toxic / clean) - F.lit(float(np.log((totals[1] + 1) / (totals[0] + 1))))
    evidence = ratio / F.sqrt(1 / toxic + 1 / clean)
    rows = (feature_counts(labelled).withColumn("evidence", evidence).where(F.col("evidence") > MIN_EVIDENCE)
            .orderBy(F.desc("evidence"), "feature").limit(MAX_FEATURES).collect())
    return [r["feature"] for r in rows]


def sentence_features(labelled: DataFrame, chosen: list[int]) -> pa.Table:
    """For every labelled document: label, sentences without a chosen feature, and the features of the
    others, with how many each of these sentences has.

    Of a document, only the numbers of chosen features reach the driver.
    """
    number = {f: i for i, f in enumerate(chosen)}
    lists = pa.list_(pa.int32())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Remembered(lambda word: [number[f] for f in features(word) if f in number])
        for batch in batches:
            rows = []
            for text in batch.column(0).to_pylist():
                parts = [[i for word in set(part.split()) for i in known[word]] for part in ENDS.split(text)]
                found = [p for p in parts if p]
                rows.append((len(parts) - len(found), [len(p) for p in found], [i for p in found for i in p]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), *(pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int32(), lists, lists)))],
                ["toxic", "plain", "counts", "features"])

    return labelled.mapInArrow(run, "toxic int, plain int, counts array<int>, features array<int>").toArrow()


def fit(sample: pa.Table, chosen: list[int], steps: int = STEPS, rate: float = 0.1, penalty: float = 1e-4) -> SentenceModel:
    """Weights that make the noisy-or of the sentences' scores agree with the labels (Adam).

    Halfway, features with a weight under ``LEAST_WEIGHT`` go: they are chance finds, and would add
    up in long sentences.
    """
    toxic, plain = (sample.column(c).to_numpy().astype(np.float64) for c in ("toxic", "plain"))
    counts, feature = (sample.column(c).combine_chunks() for c in ("counts", "features"))
    rows, sizes = len(toxic), counts.flatten().to_numpy()
    owner = np.repeat(np.arange(rows), counts.value_lengths().to_numpy())
    of_sentence, feature = np.repeat(np.arange(len(sizes)), sizes), feature.flatten().to_numpy()
    weights = np.zeros(len(chosen) + 1)
    weights[-1] = -6.0
    mean, square, used = np.zeros_like(weights), np.zeros_like(weights), np.ones(len(weights), bool)
    for step in range(1, steps + 1):
        logit = np.bincount(of_sentence, weights[feature], len(sizes)) + weights[-1]
        none = np.log1p(np.exp(weights[-1]))
        clean = np.bincount(owner, np.logaddexp(0, logit), rows) + plain * none  # -log P(no toxic sentence)
        pull = np.where(toxic == 1, -1 / np.expm1(np.maximum(clean, 1e-9)), 1.0)
        slope = pull[owner] * (1 + np.tanh(logit / 2)) / 2
        grad = np.append(np.bincount(feature, slope[of_sentence], len(chosen)),
                         slope.sum() + (pull * plain).sum() / (1 + np.exp(-weights[-1]))) / rows
        grad[:-1] += penalty * weights[:-1]
        mean, square = 0.9 * mean + 0.1 * grad, 0.999 * square + 0.001 * grad ** 2
        weights -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
        if step == steps // 2:
            used[:-1] = np.abs(weights[:-1]) >= LEAST_WEIGHT
        weights[~used] = 0.0
    return SentenceModel({f: float(w) for f, w in zip(chosen, weights) if w}, float(weights[-1]))


def train(docs: DataFrame, labels: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> SentenceModel | None:
    """A model from labelled documents that are not held out; None if one label is missing.

    At most ``documents`` labels are used, taken by a hash of their id. So few can go to every task,
    and texts stay where they are. Null texts, ids and labels are left out.
    """
    marks = (labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id")))
                   .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))
    share = int(min(1.0, documents / max(marks.count(), 1)) * (1 << 20))
    sample = marks.where(F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 20)) < share).limit(documents)
    labelled = stored(docs.where("text is not null").select("doc_id", "text").join(F.broadcast(sample), "doc_id")
                          .select("text", "toxic"), "labelled")
    chosen = telling_features(labelled)
    return fit(sentence_features(labelled, chosen), chosen) if chosen else None


def scorer(model: SentenceModel | None):
    """A column function: text to ``(score, worst_start, worst_end, worst_score)``.

    The worst sentence is given by its first and past-the-end character. A text without words
    scores 0 and has no worst sentence, and so does every text if there is no model.
    """

    def score(text: str | None, known: Remembered) -> tuple:
        start, clean, worst = 0, 0.0, (-math.inf, None, None)
        for part in ENDS.split(text or ""):
            if words := set(part.split()):
                logit = model.bias + sum(map(known.__getitem__, words))
                clean += plain if logit == model.bias else math.log1p(math.exp(min(logit, 500.0)))
                if logit > worst[0]:
                    worst = logit, start, start + len(part)
            start += len(part) + 1
        return -math.expm1(-clean), worst[1], worst[2], 1 / (1 + math.exp(-worst[0])) if clean else None

    @F.pandas_udf("score double, worst_start int, worst_end int, worst_score double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = model.word_weights() if model else None
        for texts in batches:
            rows = [score(t, known) if model else (0.0, None, None, None) for t in texts]
            yield pd.DataFrame(rows, columns=["score", "worst_start", "worst_end", "worst_score"]).astype(
                {"worst_start": "Int32", "worst_end": "Int32", "worst_score": "float64"})

    plain = math.log1p(math.exp(model.bias)) if model else 0.0
    return scores


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, with the columns of ``docs``."""
    return docs.where(scorer(train(docs, labels))(F.col("text"))["score"] < threshold)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, and its worst sentence."""
    docs = read(spark, data_dir, "documents")
    model = train(docs, read(spark, data_dir, "labels"))
    found = docs.select("doc_id", scorer(model)(F.col("text")).alias("found"))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "found.score",
                        (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
                        "found.worst_start", "found.worst_end", "found.worst_score")

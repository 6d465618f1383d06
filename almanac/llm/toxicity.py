"""Toxicity by logistic regression over hashed words, learned online with FTRL-proximal.

A text's features are which words, pairs of neighbouring words and pairs with one
word between them (skip-grams) it holds, each hashed to one of a million places.
Every place has a learning rate of its own, which falls with the gradients it has
seen, and an L1 penalty keeps the weight of a place at exactly zero until labels
agree on it.  A few thousand weights remain, and these go to the executors.

The model is fitted on the Spark driver to a bounded sample of labelled documents,
of which only the places are collected.  Scoring reads whole texts, a fixed number
of words at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.batches import bound_batches
from almanac.llm.samples import collect_labelled, held_out

PLACE_BITS = 20
SAMPLE = 20_000  # labelled documents that the model is fitted to, at most
FEATURES = 32_000_000  # and their features, 128 MB
ACCEPT = 0.5
PIECE = 100_000  # words hashed at a time

WORD = re.compile(r"\w+")
# Odd multipliers that spread a word's checksum, one for each role it can have.
ALONE, LEFT, RIGHT, BEFORE, AFTER = (np.uint64(m) for m in np.random.default_rng(5).integers(1, 1 << 63, 5) * 2 + 1)


def _pieces(text: str) -> Iterator[np.ndarray]:
    """Checksums of a text's words in lower case; each piece starts with the last two of the one before."""
    words, last = WORD.finditer(text), np.zeros(0, np.uint64)
    while len(new := np.fromiter((crc32(m[0].lower().encode("utf-8", "replace")) + 1 for m in islice(words, PIECE)), np.uint64)):
        last = np.concatenate([last[-2:], new])
        yield last


def features(text: str | None) -> np.ndarray:
    """Places of a text's words, pairs and skip-grams, each once and in order; null has none."""
    found = np.zeros(0, np.int32)
    for words in _pieces(text or ""):
        keys = [words * ALONE, words[:-1] * LEFT ^ words[1:] * RIGHT, words[:-2] * BEFORE ^ words[2:] * AFTER]
        places = (np.concatenate(keys) * ALONE) >> np.uint64(64 - PLACE_BITS)
        found = np.union1d(found, places.astype(np.int32))
    return found


@dataclass(frozen=True)
class SparseModel:
    """Places that have a weight, in order, their weights, and the bias."""

    places: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, places: np.ndarray) -> float:
        if len(self.places):
            at = np.minimum(np.searchsorted(self.places, places), len(self.places) - 1)
            total = self.weights[at][self.places[at] == places].sum()
        else:
            total = 0.0
        return float(1 / (1 + np.exp(-np.clip(self.bias + total, -30, 30))))


def fit(examples: list[np.ndarray], labels: np.ndarray, epochs: int = 3, alpha: float = 1.0, beta: float = 1.0, l1: float = 8.0, l2: float = 1.0) -> SparseModel:
    """Learn from one example at a time, in a seeded order.

    Toxic examples are rare, so each counts as the square root of how many others
    there are to one.  Without examples every score is 0.5.
    """
    z, squares = np.zeros(1 << PLACE_BITS), np.zeros(1 << PLACE_BITS)
    bias, bias_squares = 0.0, 0.0
    toxic = int((labels == 1).sum())
    weight = np.sqrt(max(1, len(labels) - toxic) / max(1, toxic))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        pull = z[at]
        return np.where(np.abs(pull) > l1, (np.sign(pull) * l1 - pull) / ((beta + np.sqrt(squares[at])) / alpha + l2), 0.0)

    random = np.random.default_rng(3)
    for _ in range(epochs):
        for i in random.permutation(len(examples)):
            at = examples[i]
            now = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(bias + now.sum(), -30, 30))) - labels[i]
            gradient *= weight if labels[i] else 1.0
            before = squares[at]
            squares[at] = before + gradient**2
            z[at] += gradient - (np.sqrt(squares[at]) - np.sqrt(before)) / alpha * now
            bias_squares += gradient**2
            bias -= alpha * gradient / (beta + np.sqrt(bias_squares))
    final = weights(slice(None))
    places = np.flatnonzero(final)
    return SparseModel(places.astype(np.int32), final[places], float(bias))


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, size: int = FEATURES, text: str = "text", id_col: str = "doc_id") -> SparseModel:
    """Fit the model to at most ``sample`` labelled documents with at most ``size`` features.

    ``labels`` has the id and ``toxic``, 0 or 1; see :func:`samples.collect_labelled`.
    """
    bound_batches(docs.sparkSession)

    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        return pa.array([features(t.as_py()).tobytes() for t in texts], pa.binary())

    rows = collect_labelled(docs.select(id_col, text), labels, "toxic", encoded(F.col(text)), sample, size * 4, id_col)
    return fit([np.frombuffer(r["_features"], np.int32) for r in rows], np.array([float(r["_label"]) for r in rows]))


def toxicity(text: Column, model: SparseModel) -> Column:
    """Score from 0 to 1; null and empty texts get that of a text without words."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(features(t.as_py())) for t in texts], pa.float64())

    return score(text)


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity score, and whether it counts as toxic."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    model = train(docs, spark.read.parquet(f"{root}/labels.parquet"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))

"""Text quality by attention over passages (multiple-instance learning).

Labels mark whole documents, but junk may fill only a part of one.  Every
text is cut into passages of a fixed number of bytes and each passage is
encoded by how it is written: shares of kinds of characters, word lengths and
words said again at once.  A small network gives each passage a gated attention
weight, and the weighted mean of the passages' representations is scored.  Both
are learned from document labels alone.

The network is fitted on the Spark driver to a bounded sample of labelled
documents and passages; what is collected are features, not texts.
Scoring runs on the executors over whole texts, a few megabytes at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.batches import bound_batches
from almanac.llm.samples import collect_labelled, held_out

PASSAGE_BYTES = 512
PIECE = 4096  # passages encoded at a time
SAMPLE = 6000  # labelled documents that the network is fitted to, at most
PASSAGES = 200_000  # and their passages, 12 MB of features
ACCEPT = 0.3

# Kinds of byte; the last two are those of other languages' letters and everything else.
KINDS = [b" \t\v\f\r", b"\n", b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"-()", b"!?", b"<>{}[]/\\=_", b"|", b"#$%&*+@^~`"]
KIND_OF = np.full(256, len(KINDS) + 1, np.int64)
for _i, _kind in enumerate(KINDS):
    KIND_OF[list(_kind)] = _i
KIND_OF[128:] = len(KINDS)
N_KINDS = len(KINDS) + 2
N_FEATURES = N_KINDS + 3
PLACE = np.random.default_rng(1).integers(1, 1 << 62, 64) | 1  # weights of a byte's place in its word


def _texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a batch and where each text starts; null counts as empty."""
    whole = pc.fill_null(texts, "").cast(pa.large_binary())
    _, offsets, data = whole.buffers()
    starts = np.frombuffer(offsets, np.int64)[whole.offset : whole.offset + len(whole) + 1]
    return np.frombuffer(data or b"", np.uint8), starts


def _encode(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Features of passages that lie one after the other in ``data``."""
    n = len(lengths)
    passage = np.repeat(np.arange(n), lengths)
    kind = KIND_OF[data]
    shares = np.bincount(passage * N_KINDS + kind, minlength=n * N_KINDS).reshape(n, N_KINDS)
    inside = np.flatnonzero(kind > 1)
    of = passage[inside]
    first = np.ones(inside.size, bool)
    first[1:] = (np.diff(inside) > 1) | (np.diff(of) > 0)
    starts = np.flatnonzero(first)
    words = again = np.zeros(n)
    if starts.size:
        place = np.arange(inside.size) - np.repeat(starts, np.diff(np.append(starts, inside.size)))
        names = np.add.reduceat((data[inside].astype(np.int64) + 1) * PLACE[place & 63], starts)
        owner = of[starts]
        words = np.bincount(owner, minlength=n)
        same = (names[1:] == names[:-1]) & (owner[1:] == owner[:-1])
        again = np.bincount(owner[1:][same], minlength=n)
    size, words = np.maximum(lengths, 1), np.maximum(words, 1)
    more = [again / words, np.log1p(size) / 6, np.minimum(size / words, 40) / 10]
    return np.column_stack([shares / size[:, None], *more]).astype(np.float32)


def encode_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and the number of passages of each text (one at least)."""
    data, starts = _texts(texts)
    counts = np.maximum(1, -(-np.diff(starts) // PASSAGE_BYTES))
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    begin = np.repeat(starts[:-1], counts) + nth * PASSAGE_BYTES
    end = np.minimum(begin + PASSAGE_BYTES, np.repeat(starts[1:], counts))
    pieces = [_encode(data[begin[i] : end[min(i + PIECE, len(end)) - 1]], (end - begin)[i : i + PIECE]) for i in range(0, len(begin), PIECE)]
    return np.concatenate(pieces) if pieces else np.zeros((0, N_FEATURES), np.float32), counts


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Weights of the network; see :meth:`forward` for their use."""

    weights: dict[str, np.ndarray]
    mean: np.ndarray
    scale: np.ndarray

    def forward(self, features: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        w, starts, doc = self.weights, np.cumsum(counts) - counts, np.repeat(np.arange(len(counts)), counts)
        x = (features - self.mean) / self.scale
        h = np.tanh(x @ w["encode"] + w["encode_bias"])
        view, gate = np.tanh(h @ w["view"]), _sigmoid(h @ w["gate"])
        heed = (view * gate) @ w["heed"]
        heed = np.exp(heed - np.maximum.reduceat(heed, starts)[doc])
        heed /= np.add.reduceat(heed, starts)[doc]
        pooled = np.add.reduceat(heed[:, None] * h, starts)
        return {"x": x, "h": h, "view": view, "gate": gate, "heed": heed, "pooled": pooled, "score": _sigmoid(pooled @ w["out"] + w["bias"])}

    def gradients(self, counts: np.ndarray, labels: np.ndarray, at: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        """Of the mean log loss."""
        w, starts, doc = self.weights, np.cumsum(counts) - counts, np.repeat(np.arange(len(counts)), counts)
        miss = (at["score"] - labels) / len(labels)
        pooled = (miss[:, None] * w["out"])[doc]
        pull = (pooled * at["h"]).sum(axis=1)
        heed = at["heed"] * (pull - np.add.reduceat(at["heed"] * pull, starts)[doc])
        both = heed[:, None] * w["heed"]
        view = both * at["gate"] * (1 - at["view"] ** 2)
        gate = both * at["view"] * at["gate"] * (1 - at["gate"])
        h = (at["heed"][:, None] * pooled + view @ w["view"].T + gate @ w["gate"].T) * (1 - at["h"] ** 2)
        return {
            "encode": at["x"].T @ h, "encode_bias": h.sum(axis=0), "view": at["h"].T @ view, "gate": at["h"].T @ gate,
            "heed": (at["view"] * at["gate"]).T @ heed, "out": at["pooled"].T @ miss, "bias": miss.sum(),
        }

    def scores(self, texts: pa.Array) -> np.ndarray:
        return self.forward(*encode_passages(texts))["score"] if len(texts) else np.zeros(0)


def fit(features: np.ndarray, counts: np.ndarray, labels: np.ndarray, steps: int = 250, width: int = 12, rate: float = 0.03) -> AttentionModel:
    """Fit the network by Adam over the whole sample.  Without documents every score is 0.5."""
    random = np.random.default_rng(7)
    shapes = {"encode": (N_FEATURES, width), "encode_bias": (width,), "view": (width, width), "gate": (width, width), "heed": (width,), "out": (width,), "bias": ()}
    if not len(labels):
        return AttentionModel({k: np.zeros(s) for k, s in shapes.items()}, np.zeros(N_FEATURES), np.ones(N_FEATURES))
    weights = {k: random.normal(0, 0.3, s) for k, s in shapes.items()}
    model = AttentionModel(weights, features.mean(axis=0), features.std(axis=0) + 1e-3)
    mean, square = ({k: np.zeros(s) for k, s in shapes.items()} for _ in range(2))
    for step in range(1, steps + 1):
        for k, g in model.gradients(counts, labels, model.forward(features, counts)).items():
            g = g + 1e-4 * weights[k]
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g * g
            weights[k] = weights[k] - rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
    return model


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, passages: int = PASSAGES, text: str = "text", id_col: str = "doc_id") -> AttentionModel:
    """Fit the network to at most ``sample`` labelled documents with at most ``passages`` passages.

    ``labels`` has the id and ``quality``, 0 or 1; see :func:`samples.collect_labelled`.
    """
    bound_batches(docs.sparkSession)

    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        features, counts = encode_passages(texts)
        ends = np.cumsum(counts)
        return pa.array([features[a:b].tobytes() for a, b in zip(ends - counts, ends)], pa.binary())

    rows = collect_labelled(docs.select(id_col, text), labels, "quality", encoded(F.col(text)), sample, passages * N_FEATURES * 4, id_col)
    parts = [np.frombuffer(r["_features"], np.float32).reshape(-1, N_FEATURES) for r in rows]
    features = np.concatenate(parts) if parts else np.zeros((0, N_FEATURES), np.float32)
    return fit(features, np.array([len(p) for p in parts], np.int64), np.array([float(r["_label"]) for r in rows]))


def quality(text: Column, model: AttentionModel) -> Column:
    """Score from 0 to 1; null and empty texts are scored as one empty passage."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts).astype(np.float64))

    return score(text)


def drop_poor(docs: DataFrame, labels: DataFrame, accept: float = ACCEPT) -> DataFrame:
    """``docs`` whose text scores ``accept`` or more, all columns as they were."""
    return docs.where(quality(F.col("text"), train(docs, labels)) >= accept)


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score, and whether it is accepted."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    model = train(docs, spark.read.parquet(f"{root}/labels.parquet"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))

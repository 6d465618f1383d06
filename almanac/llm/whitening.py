"""Whitening of embeddings from a covariance put together by polarisation.

A covariance of two dimensions is half of what the variance of their sum
exceeds both variances by.  So only squares are added up: those of every
centred dimension and of every sum of two.  Vectors are integers, centred by
the whole part of their mean before they are squared; the rest of the mean is
corrected for with whole numbers of any size, so every variance is exact until
it becomes a double.  What reaches the Spark driver is one number for each pair
of dimensions; its eigenvectors then rotate and scale the vectors in the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

COMPONENTS = 8
SCALE, SHIFT = 1024, 100_000
LIMIT = 1 << 27  # larger entries count as this once they are scaled
ROWS = 1024  # vectors whose pairs of dimensions are squared at a time


def integer_vector(vector: Column, scale: int = SCALE, shift: int = SHIFT) -> Column:
    """Floor of each entry times ``scale``, plus ``shift``; null if the vector or an entry is null or not finite."""
    inside = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    scaled = F.transform(vector, lambda c: F.floor(F.greatest(F.least(c.cast("double") * scale, F.lit(float(LIMIT))), F.lit(-float(LIMIT)))) + shift)
    return F.when(inside, scaled)


def _matrix(vectors: pa.Array, dims: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


@dataclass(frozen=True)
class Moments:
    """Number of vectors, sum of each dimension, and their covariance (divisor ``n``)."""

    n: int
    sums: list[int]
    covariance: np.ndarray


def _square_sums(vectors: DataFrame, whole: np.ndarray) -> list[int]:
    """Exact sums of squares of the dimensions less ``whole``, then of their sums in pairs."""
    dims = len(whole)
    first, second = np.triu_indices(dims, 1)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = [0] * (dims + len(first))
        for batch in batches:
            z = _matrix(batch["x"], dims) - whole
            # as many vectors at a time as can't overflow 64 bits
            step = int(min(ROWS, max(1, (1 << 62) // (4 * int(np.abs(z).max(initial=1)) ** 2 + 1))))
            for i in range(0, len(z), step):
                part = z[i : i + step]
                squares = [(part**2).sum(axis=0), ((part[:, first] + part[:, second]) ** 2).sum(axis=0)]
                total = [a + b for a, b in zip(total, np.concatenate(squares).tolist())]
        places = pa.array(range(len(total)), pa.int64())
        yield pa.RecordBatch.from_arrays([places, pa.array(total, pa.decimal128(38, 0))], ["place", "total"])

    # a row for each dimension and pair
    sums = vectors.select("x").mapInArrow(add, "place long, total decimal(38,0)").groupBy("place").agg(F.sum("total").alias("total")).collect()
    found = {r["place"]: int(r["total"]) for r in sums}
    return [found.get(i, 0) for i in range(dims + len(first))]


def moments(vectors: DataFrame, dims: int) -> Moments:
    """Moments of the integer vectors ``x``."""
    got = vectors.agg(F.count(F.lit(1)), *[F.sum(F.get("x", F.lit(d))) for d in range(dims)]).first()
    n, sums = got[0], [s or 0 for s in got[1:]]
    if not n:
        return Moments(0, sums, np.zeros((dims, dims)))
    whole = [s // n for s in sums]
    rest = np.array([s - n * w for s, w in zip(sums, whole)], object)
    squares = np.array(_square_sums(vectors, np.array(whole, np.int64)), object)
    first, second = np.triu_indices(dims, 1)
    # n squared times each variance: the squares were taken about the whole part of the mean
    alone = n * squares[:dims] - rest**2
    both = n * squares[dims:] - (rest[first] + rest[second]) ** 2
    covariance = np.diag([v / n**2 for v in alone]).astype(float)
    covariance[first, second] = covariance[second, first] = [v / (2 * n**2) for v in both - alone[first] - alone[second]]
    return Moments(n, sums, covariance)


@dataclass(frozen=True)
class Whitening:
    """``turn`` maps a centred vector to its components; ``explained`` is each one's share of the variance."""

    moments: Moments
    turn: np.ndarray
    explained: np.ndarray

    @classmethod
    def of(cls, found: Moments, components: int = COMPONENTS) -> "Whitening":
        """The directions with the largest variances; those without any are left out."""
        values, vectors = np.linalg.eigh(found.covariance)
        order = np.argsort(-values, kind="stable")[:components]
        trace = np.trace(found.covariance)
        order = order[values[order] > 1e-12 * trace]
        vectors = vectors[:, order]
        signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(order))]) if len(order) else np.ones(0)
        return cls(found, vectors * signs / np.sqrt(values[order]), values[order] / trace if trace else values[order])

    def apply(self, x: np.ndarray) -> np.ndarray:
        n = self.moments.n
        whole = np.array([s // n for s in self.moments.sums], np.int64)
        rest = np.array([(s % n) / n for s in self.moments.sums])
        return (x - whole - rest) @ self.turn

    def deviation(self, x: np.ndarray) -> pa.Array:
        """Squares of ``n * x`` less the sums, added up; null where that doesn't fit 64 bits."""
        n, sums = self.moments.n, self.moments.sums
        whole = np.array([s // n for s in sums], np.int64)
        z, rest = x - whole, np.array([s % n for s in sums], np.int64)
        fits = ((n * z.astype(float) - rest) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
        exact = ((n * np.where(fits[:, None], z, 0) - rest) ** 2).sum(axis=1)
        return pa.array(exact, pa.int64(), mask=~fits)


def whiten(rows: DataFrame, id_col: str, vector: str, components: int = COMPONENTS) -> tuple[DataFrame, Whitening]:
    """``id_col``, ``deviation`` and the array ``whitened`` of every row with a whole vector, and the whitening.

    Vectors of another length than most (of two lengths alike, than the longer)
    are left out like those with null or infinite entries.  Repeated rows count each.
    """
    vectors = rows.select(id_col, integer_vector(F.col(vector)).alias("x")).where("x is not null")
    lengths = vectors.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    dims = lengths["dims"] if lengths else 0
    vectors = vectors.where(F.size("x") == dims)
    found = Whitening.of(moments(vectors, dims), components) if dims else Whitening(Moments(0, [], np.zeros((0, 0))), np.zeros((0, 0)), np.zeros(0))

    @F.arrow_udf("struct<deviation: long, whitened: array<double>>")
    def turned(x: pa.Array) -> pa.Array:
        x = _matrix(x, dims)
        return pa.StructArray.from_arrays([found.deviation(x), pa.array(list(found.apply(x)), pa.list_(pa.float64()))], ["deviation", "whitened"])

    return vectors.select(id_col, turned("x").alias("_t")).select(id_col, "_t.*"), found


def identity_error(whitened: DataFrame, components: int) -> float | None:
    """Largest entry of the covariance of ``whitened`` less the identity; null without vectors."""
    w = [F.get("whitened", F.lit(i)) for i in range(components)]
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    if not pairs:
        return None
    got = whitened.agg(*[F.covar_pop(w[i], w[j]) for i, j in pairs]).first()
    return None if got[0] is None else max(abs(v - (i == j)) for v, (i, j) in zip(got, pairs))


def whiten_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The largest components of every embedding, one row each, scaled to variance one."""
    rows, found = whiten(spark.read.parquet(f"{root}/embeddings.parquet"), "vec_id", "embedding")
    error = identity_error(rows, len(found.explained))
    shares = F.array(*[F.lit(float(e)) for e in found.explained]).cast("array<double>")
    spread = rows.select("vec_id", "deviation", F.posexplode("whitened").alias("_i", "whitened"))
    return spread.select(
        "vec_id",
        (F.col("_i") + 1).alias("component"),
        F.lit(found.moments.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("_i")).alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )

"""Centroid clustering of vectors by way of a vector approximation file.

Vectors of integers are stored with an approximation beside them: for each
dimension the number of the cell, a few bits, that the component lies in.  In
every round, tables say for each dimension, cell and centroid how far the
component adds to the distance at least and at most.  Summed up they give an
interval for each centroid, and only where intervals overlap the nearest one is
found from the full vector.  What all centroids have in common is left out of
the distance, which makes the intervals narrow.

Cells are cut at quantiles of a bounded sample.  That decides how often
intervals overlap, never the result.  A task reads approximation and vector in
one scan, so no vector is shuffled, however many are equal; new centroids are
exact sums, which Spark adds up over the tasks.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.session import ensure_checkpoint_dir

BITS = 6
SAMPLE = 4096  # vectors from which the cells are cut
LIMIT = 1 << 27  # larger components count as this, so that distances fit 64 bits


def integer_vector(vector: Column, dims: int, scale: int) -> Column:
    """Floor of each component times ``scale``; null unless there are ``dims`` finite components."""
    inside = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    numbers = F.transform(vector, lambda c: F.floor(F.greatest(F.least(c.cast("double") * scale, F.lit(float(LIMIT))), F.lit(-float(LIMIT)))).cast("int"))
    return F.when((F.size(vector) == dims) & inside, numbers)


def _matrix(vectors: pa.Array, dims: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims).astype(np.int64)


@dataclass(frozen=True)
class Cells:
    """``edges`` holds for each dimension the first value of each cell, and one past the last."""

    edges: np.ndarray
    bits: int

    @classmethod
    def cut(cls, sample: np.ndarray, bits: int = BITS) -> "Cells":
        """Cells with about equally many values; the first and last are for values outside the sample."""
        inner = np.floor(np.quantile(sample, np.linspace(0, 1, 2**bits - 1), axis=0)).astype(np.int64).T
        inner[:, -1] += 1
        ends = np.full((len(inner), 1), LIMIT, np.int64)
        return cls(np.hstack([-ends, inner, ends + 1]), bits)

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        cells = np.stack([np.searchsorted(e[1:-1], x, side="right") for e, x in zip(self.edges, vectors.T)], axis=1)
        return np.packbits(np.unpackbits(cells.astype(np.uint8)[..., None], axis=2)[..., 8 - self.bits :].reshape(len(cells), -1), axis=1)

    def decode(self, packed: np.ndarray) -> np.ndarray:
        dims = len(self.edges)
        bits = np.unpackbits(packed, axis=1)[:, : dims * self.bits].reshape(-1, dims, self.bits)
        return bits @ (1 << np.arange(self.bits)[::-1])


class Search:
    """Nearest centroids by intervals from the cells, and by full vectors where these overlap."""

    def __init__(self, cells: Cells, centroids: np.ndarray):
        self.cells, self.centroids = cells, centroids
        # distance less that to a point in the middle: linear in the component, so extreme at a cell's ends
        middle = centroids.sum(axis=0) // len(centroids)
        fixed, slope = (centroids**2 - middle**2).T[:, None], 2 * (centroids - middle).T[:, None]
        at = [fixed - ends[..., None] * slope for ends in (cells.edges[:, :-1], np.maximum(cells.edges[:, 1:] - 1, cells.edges[:, :-1]))]
        self.low, self.high = np.minimum(*at), np.maximum(*at)

    def candidates(self, packed: np.ndarray) -> np.ndarray:
        """Whether each centroid can be the nearest one, for each vector."""
        cells = self.cells.decode(packed)
        low, high = (sum(table[d][cells[:, d]] for d in range(len(table))) for table in (self.low, self.high))
        return low <= high.min(axis=1)[:, None]

    def nearest(self, packed: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Number of the nearest centroid, the smallest of several."""
        near = self.candidates(packed)
        overlap = near.sum(axis=1) > 1
        distance = np.full(near.shape, np.iinfo(np.int64).max)
        distance[near & ~overlap[:, None]] = 0
        for k, centroid in enumerate(self.centroids):
            rows = np.flatnonzero(near[:, k] & overlap)
            distance[rows, k] = ((vectors[rows] - centroid) ** 2).sum(axis=1)
        return distance.argmin(axis=1)


def _packed(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)


def with_cells(vectors: DataFrame, cells: Cells) -> DataFrame:
    """``vectors`` with the approximation of ``x`` as ``cells``."""

    @F.arrow_udf("binary")
    def encode(x: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for row in cells.encode(_matrix(x, len(cells.edges)))], pa.binary())

    return vectors.withColumn("cells", encode("x"))


def move_centroids(vectors: DataFrame, search: Search) -> np.ndarray:
    """Each centroid replaced by the floor of its vectors' mean; one without vectors stays."""
    k, dims = search.centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, dims + 1), np.int64)
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch["x"], dims)
                cluster = search.nearest(_packed(batch["cells"]), x)
                for c in np.unique(cluster):
                    rows = x[cluster == c]
                    total[c] += np.append(rows.sum(axis=0), len(rows))
        cluster, place = np.divmod(np.arange(total.size), dims + 1)
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(place), pa.array(total.ravel())], ["cluster", "place", "total"])

    sums = vectors.select("x", "cells").mapInArrow(add, "cluster long, place long, total long").groupBy("cluster", "place").agg(F.sum("total"))
    total = np.zeros((k, dims + 1), np.int64)
    for cluster, place, value in sums.collect():  # a row for each centroid and dimension
        total[cluster, place] = value
    filled = total[:, -1:] > 0
    return np.where(filled, total[:, :-1] // np.maximum(total[:, -1:], 1), search.centroids)


def cluster(
    rows: DataFrame, id_col: str, vector: str, k: int = 16, rounds: int = 3, dims: int = 64, scale: int = 64, bits: int = BITS
) -> tuple[DataFrame, np.ndarray]:
    """Assign every vector to one of ``k`` centroids; returns ``id_col, cluster, distance`` and the centroids.

    Vectors are taken as integers (see :func:`integer_vector`); rows without
    ``dims`` finite components are left out, and repeated rows count each.  The
    first centroids are the vectors with the smallest hashes of their ids, so a
    table with fewer than ``k`` vectors has fewer clusters.  ``distance`` is squared.
    """
    spark = rows.sparkSession
    vectors = rows.select(id_col, integer_vector(F.col(vector), dims, scale).alias("x")).where("x is not null")
    first = F.sha2(F.concat(F.lit("1:"), F.col(id_col).cast("string")), 256).asc_nulls_last()
    centroids = np.array([r["x"] for r in vectors.orderBy(first, "x").limit(k).collect()], np.int64).reshape(-1, dims)
    if not len(centroids):
        return vectors.select(id_col, F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    sample = np.array([r["x"] for r in vectors.select("x").orderBy(F.xxhash64(id_col), "x").limit(SAMPLE).collect()], np.int64)
    cells = Cells.cut(sample, bits)
    stored = os.path.join(ensure_checkpoint_dir(spark), f"vectors-{uuid.uuid4().hex}")
    with_cells(vectors, cells).write.parquet(stored)
    vectors = spark.read.parquet(stored)
    for _ in range(rounds):
        centroids = move_centroids(vectors, Search(cells, centroids))
    search = Search(cells, centroids)

    @F.arrow_udf("struct<cluster: int, distance: long>")
    def assign(packed: pa.Array, x: pa.Array) -> pa.Array:
        x = _matrix(x, dims)
        found = search.nearest(_packed(packed), x) if len(x) else np.zeros(0, np.int64)
        distance = ((x - centroids[found]) ** 2).sum(axis=1)
        return pa.StructArray.from_arrays([pa.array(found, pa.int32()), pa.array(distance, pa.int64())], ["cluster", "distance"])

    return vectors.select(id_col, assign("cells", "x").alias("_near")).select(id_col, "_near.*"), centroids


def cluster_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's cluster, with the distances summed over its cluster and over all."""
    rows = spark.read.parquet(f"{root}/embeddings.parquet")
    found, centroids = cluster(rows, "vec_id", "embedding")
    found = found.checkpoint()
    inertia = {r["cluster"]: r["total"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = [(i, inertia.get(i), sum(inertia.values()), name) for i, name in enumerate(names)]
    clusters = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # a row for each centroid
    return found.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")

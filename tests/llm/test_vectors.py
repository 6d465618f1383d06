"""Clustering and whitening of embeddings against plain numpy, odd rows included."""

from __future__ import annotations

import hashlib
from fractions import Fraction

import numpy as np
import pytest

from almanac.llm import clusters, whitening

NAN, INF = float("nan"), float("inf")


def _write(spark, path, vectors, name="embeddings"):
    """An embeddings table with columns whose names the operators use for their own."""
    rows = [(i, None if v is None else [None if c is None else float(c) for c in v], 1, "x") for i, v in vectors]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, cluster int, x string").write.parquet(f"{path}/{name}.parquet")
    return str(path)


def _plain_clusters(vectors, k=16, rounds=3, dims=64):
    kept = [(i, [int(np.floor(np.float64(c) * 64)) for c in np.array(v, np.float32)]) for i, v in vectors if v is not None and len(v) == dims and None not in v and np.isfinite(np.array(v, float)).all()]
    centroids = [x for _, x in sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:k]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(x, c)), j) for j, c in enumerate(centroids)) for _, x in kept]

    for _ in range(rounds):
        found = assign()
        for j in range(len(centroids)):
            mine = [x for (_, x), (_, c) in zip(kept, found) if c == j]
            centroids[j] = [sum(col) // len(mine) for col in zip(*mine)] if mine else centroids[j]
    found = assign()
    inertia = [sum(d for d, c in found if c == j) for j in range(len(centroids))]
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, c, d, inertia[c], sum(inertia), names[c]) for (i, _), (d, c) in zip(kept, found))


def _odd(random, dims=64):
    """Vectors in loose groups, a frequent one, ties, and some that don't count."""
    groups = random.normal(0, 0.3, (12, dims))
    vectors = [(i, groups[i % 12] + random.normal(0, 0.1, dims)) for i in range(300)]
    vectors += [(i, groups[0]) for i in range(300, 420)] + [(5, vectors[5][1]), (420, np.zeros(dims)), (421, np.full(dims, 30.0))]
    broken = [None, [], [1.0] * (dims - 1), [NAN] + [0.0] * (dims - 1), [INF] * dims, [None] + [0.0] * (dims - 1)]
    return vectors + list(enumerate(broken, 500))


@pytest.mark.parametrize("n", [0, 5, 600])
def test_clusters_match_a_plain_version(spark, tmp_path, n):
    vectors = _odd(np.random.default_rng(1))[-n or 10**6 :] if n else []
    got = clusters.cluster_embeddings(spark, _write(spark, tmp_path, vectors)).collect()
    assert sorted(tuple(r) for r in got) == _plain_clusters(vectors)


def test_cells_narrow_the_search_and_never_lose_the_nearest():
    random = np.random.default_rng(2)
    vectors = random.integers(-60, 60, (3000, 16))
    centroids = vectors[:9]
    cells = clusters.Cells.cut(vectors[:500])
    packed = cells.encode(vectors)
    search = clusters.Search(cells, centroids)
    distance = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    near = search.candidates(packed)
    assert near[np.arange(3000), distance.argmin(axis=1)].all() and near.sum(axis=1).mean() < 2
    assert (search.nearest(packed, vectors) == distance.argmin(axis=1)).all() and packed.shape[1] == 12
    assert (cells.decode(packed)[:, 3] == np.searchsorted(cells.edges[3][1:-1], vectors[:, 3], side="right")).all()


def test_whitening_matches_exact_covariance(spark, tmp_path):
    random = np.random.default_rng(4)
    dims = 12
    mixed = random.normal(0, 0.3, (dims, dims))
    vectors = [(i, random.normal(0, 1, dims) @ mixed) for i in range(200)] + [(7, np.full(dims, 50.0)), (7, np.zeros(dims))]
    broken = [None, [], [1.0, 2.0], [NAN] * dims, [None] * dims]
    got = whitening.whiten_embeddings(spark, _write(spark, tmp_path, vectors + list(enumerate(broken, 900)))).collect()
    x = [[int(np.floor(np.float64(c) * 1024)) + 100_000 for c in np.array(v, np.float32)] for _, v in vectors]
    n, sums = len(x), [sum(col) for col in zip(*x)]
    centred = [[Fraction(a) - Fraction(s, n) for a, s in zip(row, sums)] for row in x]
    exact = np.array([[float(sum(r[i] * r[j] for r in centred) / n) for j in range(dims)] for i in range(dims)])
    values, directions = np.linalg.eigh(exact)
    assert len(got) == n * 8 and {r.n for r in got} == {n} and {r.identity_error < 1e-8 for r in got} == {True}
    deviations = sorted(sum((n * a - s) ** 2 for a, s in zip(row, sums)) for row in x for _ in range(8))
    assert sorted(r.deviation for r in got) == deviations
    for k in range(1, 9):
        mine = sorted(abs(r.whitened) for r in got if r.component == k)
        want = sorted(abs(np.array(centred, float) @ directions[:, -k]) / np.sqrt(values[-k]))
        assert np.allclose(mine, want, atol=1e-9) and np.isclose(next(r.explained for r in got if r.component == k), values[-k] / values.sum())


def test_exact_moments_of_large_and_equal_entries(spark):
    rows = spark.createDataFrame([([2**40 + i, -(2**28) * (i % 2), 3],) for i in range(5)], "x array<long>")
    found = whitening.moments(rows, 3)
    assert np.allclose(found.covariance, np.cov([[i, -(2**28) * (i % 2), 3] for i in range(5)], rowvar=False, bias=True), rtol=1e-12)


@pytest.mark.parametrize("vectors", [[], [(1, None)], [(1, [0.5, 0.5])], [(1, [0.5, 0.5]), (2, [0.5, 0.5])]])
def test_whitening_without_variance_gives_no_components(spark, tmp_path, vectors):
    assert whitening.whiten_embeddings(spark, _write(spark, tmp_path, vectors)).collect() == []

"""Clusters of integer vectors against plain loops, and the progressive search against all distances."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from cinefm.llm import centroid_clusters, jobs


def distance(x, y):
    return sum((a - b) ** 2 for a, b in zip(x, y, strict=True))


def plain_clusters(rows, k, rounds, seed, size):
    kept = [(key, [math.floor(1024 * x) for x in v]) for key, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted((hashlib.sha256(f"{seed}:{key}".encode()).hexdigest(), v) for key, v in kept if key is not None)
    centroids = [v for _, v in first[:k]]
    for turn in range(rounds + 1):
        best = [min(range(len(centroids)), key=lambda c: (distance(v, centroids[c]), c)) for _, v in kept]
        if turn < rounds:
            for c in range(len(centroids)):
                mine = [v for (_, v), b in zip(kept, best, strict=True) if b == c]
                if mine:
                    centroids[c] = [sum(column) // len(mine) for column in zip(*mine, strict=True)]
    return [(key, b, distance(v, centroids[b])) for (key, v), b in zip(kept, best, strict=True)], centroids


def test_clusters_of_odd_vectors(spark):
    draw = np.random.default_rng(5)
    # Made-up vectors: few distinct values, so that ties and empty clusters occur; then rows that cannot be used.
    rows = [(i, [float(x) for x in draw.integers(-2, 3, 8) / 16]) for i in range(150)]
    rows += [(None, rows[0][1]), (3, rows[3][1]), (3, rows[4][1]), (200, None), (201, []), (202, [1.0] * 7), (203, [float("nan")] + [0.0] * 7),
             (204, [float("-inf")] + [0.0] * 7), (205, [None] + [0.0] * 7), (206, [-0.0001] * 8)]
    table = spark.createDataFrame([(*row, 1) for row in rows], "vec_id bigint, embedding array<double>, cluster int").repartition(5)
    found = centroid_clusters.cluster_vectors(table, k=6, rounds=4, seed=7, size=8)
    expected, centroids = plain_clusters(rows, 6, 4, 7, 8)
    assert sorted(map(tuple, found.members.collect()), key=repr) == sorted(expected, key=repr)
    assert found.centroids == centroids
    assert found.inertia == [sum(d for _, b, d in expected if b == c) for c in range(6)]


def test_search_equals_all_distances():
    draw = np.random.default_rng(6)
    vectors, centroids = draw.integers(-3, 4, (500, 64)) * draw.integers(1, 1 << 22, (500, 1)), draw.integers(-(1 << 23), 1 << 23, (12, 64))
    centroids[7] = centroids[2]
    vectors[:20] = centroids[[7, 1] * 10]
    basis = centroid_clusters.hadamard(64)
    best, found = centroid_clusters.nearest(vectors @ basis.T, centroids @ basis.T)
    exact = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert np.array_equal(best, exact.argmin(axis=1)) and np.array_equal(found, exact.min(axis=1) * 64)
    assert 7 not in best


def test_whole_table(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/embeddings.parquet").select("vec_id", "embedding").collect()
    expected, centroids = plain_clusters([tuple(r) for r in rows], 8, 10, 3, 64)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    total = sum(d for _, _, d in expected)
    assert sorted(map(tuple, jobs.embedding_clusters(spark, sf001).collect())) == sorted(
        (key, b, d, sum(x for _, c, x in expected if c == b), total, digests[b]) for key, b, d in expected)


def test_empty_and_too_large(spark):
    table = "vec_id bigint, embedding array<float>"
    found = centroid_clusters.cluster_vectors(spark.createDataFrame([(1, [0.0])], table))
    assert found.members.columns == ["vec_id", "cluster", "distance"] and found.members.count() == 0 and found.centroids == []
    with pytest.raises(Exception, match="beyond"):
        centroid_clusters.cluster_vectors(spark.createDataFrame([(1, [1e9] * 64)], table))

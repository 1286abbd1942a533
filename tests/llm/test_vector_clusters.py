"""Clusters of small integer vectors against plain Python, odd vectors included."""

import hashlib

import numpy as np
import pyarrow as pa

from driftwatch.llm.vector_clusters import Tournament, centroid_table, cluster_vectors, integer_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string, distance int"


def _vectors(spark, rows):
    # Two more columns whose names the operator uses itself.
    return spark.createDataFrame([(i, v, "x", 7) for i, v in rows], SCHEMA).repartition(3)


def _plain(rows, k, rounds, dims, scale, seed):
    usable = [(i, v) for i, v in rows if v and len(v) == dims and all(x is not None and np.isfinite(x) for x in v)]
    X = np.floor(scale * np.array([v for _, v in usable], np.float32).astype(np.float64)).astype(int)
    keys = [(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest(), x.tolist()) for (i, _), x in zip(usable, X)]
    C = np.array([x for _, x in sorted(keys)[:k]])

    def nearest():
        gaps = ((X[:, None] - C[None]) ** 2).sum(-1)
        return gaps.argmin(1), gaps.min(1)

    for _ in range(rounds):
        best, _ = nearest()
        for number in set(best):
            C[number] = X[best == number].sum(0) // (best == number).sum()
    best, gap = nearest()
    return sorted((-1 if i is None else i, b, d, gap[best == b].sum(), gap.sum()) for (i, _), b, d in zip(usable, best, gap)), C


def test_clusters_match_plain_python(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=4).tolist()) for i in range(200)]
    # Repeated vectors make ties between equal centroids; the others are left out or have no id.
    rows += [(300 + i, [0.5, 0.5, 0.0, -0.25]) for i in range(60)]
    rows += [(1, rows[0][1]), (None, [1.0, 2.0, 3.0, 4.0]), (None, [1.0, 2.0, 3.0, -4.0])]
    rows += [(900, None), (901, []), (902, [1.0] * 5), (903, [1.0, None, 0.0, 0.0]), (904, [1.0, float("nan"), 0.0, 0.0]), (905, [float("inf")] * 4)]
    found, centroids = cluster_vectors(_vectors(spark, rows), k=12, rounds=3, dims=4, scale=16, seed=9)
    expected, means = _plain(rows, 12, 3, 4, 16, 9)
    assert sorted((-1 if r.vec_id is None else r.vec_id, *r[1:]) for r in found.collect()) == expected
    assert centroids.tolist() == means.tolist()
    table = centroid_table(found, centroids).orderBy("cluster").collect()
    assert [r.components for r in table] == means.tolist()


def test_few_and_no_vectors(spark):
    found, centroids = cluster_vectors(_vectors(spark, [(1, [0.0, 1.0]), (2, [3.0, 1.0])]), k=5, dims=2, scale=1)
    assert len(centroids) == 2 and sorted((r.vec_id, r.distance) for r in found.collect()) == [(1, 0), (2, 0)]
    found, centroids = cluster_vectors(_vectors(spark, []), k=5, dims=2)
    assert len(centroids) == 0 and found.count() == 0 and centroid_table(found, centroids).count() == 0


def test_equally_near_centroids_go_to_the_smaller_number():
    best, distance = Tournament(np.array([[4, 0], [0, 0], [0, 0], [2, 2]])).assign(np.array([[2, 0], [0, 0], [2, 1]]))
    assert best.tolist() == [0, 1, 3] and distance.tolist() == [4, 0, 1]


def test_very_long_vectors_are_left_out():
    at, values = integer_vectors(pa.array([[1e30, 0.0], [1e6, -1.5], None]), 2, 256)
    assert at.tolist() == [1] and values.tolist() == [[256_000_000, -384]]

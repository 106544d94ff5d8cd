"""Filtered centroid assignment equals comparing every vector with every centroid."""

import hashlib
import math

import numpy as np
import pytest

from rarewatch.llm.centroids import clusters


def brute(rows, count, rounds):
    order = sorted((hashlib.sha256(f"1:{i}".encode()).hexdigest(), v) for i, v in rows if i is not None)
    centroids = [list(v) for _, v in order[:count]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids)) for _, v in rows]

    for _ in range(rounds):
        found = assign()
        for k in range(len(centroids)):
            own = [v for (_, v), (_, c) in zip(rows, found) if c == k]
            if own:
                centroids[k] = [math.floor(sum(column) / len(own)) for column in zip(*own)]
    found = assign()
    inertia = [sum(d for d, c in found if c == k) for k in range(len(centroids))]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((-1 if i is None else i, c, d, inertia[c], sum(inertia), digest[c]) for (i, _), (d, c) in zip(rows, found))


@pytest.mark.parametrize("size, spread", [(2, 3), (20, 30), (2, 2**26)])
def test_clusters_equal_brute_force(spark, size, spread):
    rng = np.random.default_rng(size)
    middles = rng.integers(-spread, spread, (5, size))
    rows = [(i, (middles[i % 5] + rng.integers(-3, 4, size)).tolist()) for i in range(200)]
    rows += [(7, rows[7][1]), (None, rows[9][1]), (500, [0] * size)]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, x array<long>, cluster int")
    got = clusters(table, count=6, rounds=3).select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
    assert sorted((-1 if r[0] is None else r[0], *r[1:]) for r in got.collect()) == brute(rows, 6, 3)


def test_few_and_equal_vectors(spark):
    schema = "vec_id long, x array<long>"
    assert clusters(spark.createDataFrame([], schema), 3, 2).count() == 0
    equal = [(i, [1, 1]) for i in range(4)]
    got = clusters(spark.createDataFrame(equal, schema), 9, 2).collect()
    assert {(r.cluster, r.distance, r.inertia) for r in got} == {(0, 0, 0)}

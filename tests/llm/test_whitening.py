"""Exact eigenpairs and whitening against numpy and plain sums."""

import math

import numpy as np
import pytest

from rarewatch.llm.eigen import characteristic_polynomial, largest_eigenpairs, positive_roots, primes_below
from rarewatch.llm.vectors import whole_vectors
from rarewatch.llm.whitening import whitened


def test_primes_are_the_largest_below_the_limit():
    prime = [n for n in range(2, 400) if all(n % d for d in range(2, n))]
    assert primes_below(400, 20) == prime[::-1][:20]
    assert primes_below(10, 9) == [7, 5, 3, 2]


def test_polynomial_and_roots_of_known_matrices(spark):
    repeated = np.diag([5, 5, 5, 2, 0, 0]).astype(object)
    assert characteristic_polynomial(spark, repeated) == [int(round(c)) for c in np.poly([5, 5, 5, 2, 0, 0])]
    assert [(round(r / 2**64, 12), m) for r, m in positive_roots(characteristic_polynomial(spark, repeated), 9)] == [(5, 3), (2, 1)]
    values, axes = largest_eigenpairs(spark, repeated, 4)
    assert np.allclose(values, [5, 5, 5, 2]) and np.allclose(axes @ axes.T, np.eye(4), atol=1e-15)


def test_close_eigenvalues_are_told_apart(spark):
    # Two eigenvalues that differ in the fifteenth digit, beyond what double precision resolves.
    big = 10**15
    matrix = np.array([[big, 1, 0], [1, big, 0], [0, 0, 7]], dtype=object)
    values, axes = largest_eigenpairs(spark, matrix, 3)
    assert np.allclose(np.abs(axes[:2, :2]), math.sqrt(0.5), atol=1e-15)
    assert values[0] - values[1] == 2


@pytest.mark.parametrize("offset", [0.0, 30000.0])
def test_whitening_equals_numpy(spark, offset):
    rng = np.random.default_rng(1)
    data = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + offset).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(0, data[0].tolist()), (None, data[1].tolist())]
    odd = [(900, None), (901, [1.0] * 5 + [None]), (902, [math.nan] * 6), (903, [math.inf] * 6), (904, []), (905, [1.0, 2.0])]
    table = spark.createDataFrame([(i, v, 3) for i, v in rows + odd], "vec_id long, embedding array<float>, component int")
    got = whitened(whole_vectors(table, "embedding", 64), 4).collect()
    x = np.array([[math.floor(64 * c) for c in v] for _, v in rows])
    n, centred = len(x), x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    expected = centred @ axes[:, :4] / np.sqrt(values[:4])
    assert len(got) == 4 * n and {r.n for r in got} == {n}
    assert next(iter({r.identity_error for r in got})) < 1e-9
    deviation = [int(v) for v in ((x * n - x.sum(axis=0)) ** 2).sum(axis=1)]
    for component in range(4):
        own = {r.vec_id: r for r in got if r.component == component + 1}
        sign = np.sign(own[5].whitened * expected[5, component])
        for i in range(300):
            assert own[i].whitened * sign == pytest.approx(expected[i, component], abs=1e-6)
            assert own[i].deviation == deviation[i]
        assert own[0].explained == pytest.approx(values[component] / values.sum(), rel=1e-9)


def test_tables_without_variance_have_no_components(spark):
    for rows in ([], [(1, [2, 3])], [(1, [2, 3]), (2, [2, 3])]):
        assert whitened(spark.createDataFrame(rows, "vec_id long, x array<long>"), 3).count() == 0
    one_direction = spark.createDataFrame([(1, [2, 3]), (2, [4, 3])], "vec_id long, x array<long>")
    assert sorted((r.vec_id, abs(round(r.whitened, 12))) for r in whitened(one_direction, 3).collect()) == [(1, 1.0), (2, 1.0)]

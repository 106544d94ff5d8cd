"""Eigenvalues and eigenvectors of a symmetric whole-number matrix, from its exact characteristic polynomial.

The polynomial is computed modulo many primes by Hessenberg reduction and put together by Chinese
remaindering. A polynomial with real roots only has exactly as many roots above ``t`` as the
coefficients of ``p(x + t)`` have sign changes; bisection by that count isolates every root,
repeated ones included. Eigenvectors come from inverse iteration in 60 digits, a few steps into the
null space of the matrix less its eigenvalue. The matrix is non-negative definite, as scatter
matrices are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from decimal import Decimal, localcontext

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rarewatch.llm.common import arrow_rows

#: Residues stay below this, so that sums of up to 2,048 products fit into 64 bits.
MAX_PRIME = 1 << 26
#: Binary places of the eigenvalues.
PLACES = 64
#: Decimal digits of the eigenvector computation.
DIGITS = 60


def primes_below(top: int, count: int) -> list[int]:
    """The ``count`` largest primes below ``top`` (itself at most 2**32), descending."""
    found: list[int] = []
    high = top
    small = np.flatnonzero(_sieve(int(top ** 0.5) + 1))
    while len(found) < count and high > 2:
        low = max(2, high - (1 << 16))
        free = np.ones(high - low, dtype=bool)
        for p in small.tolist():
            free[max(p * p, -(-low // p) * p) - low::p] = False
        found += (np.flatnonzero(free)[::-1] + low).tolist()
        high = low
    return found[:count]


def _sieve(size: int) -> np.ndarray:
    free = np.ones(max(size + 1, 2), dtype=bool)
    free[:2] = False
    for p in range(2, int(size ** 0.5) + 1):
        if free[p]:
            free[p * p::p] = False
    return free


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Characteristic polynomial modulo the prime ``p``, leading coefficient first."""
    h = (matrix % p).astype(np.int64)
    size = len(h)
    for k in range(size - 2):
        below = np.flatnonzero(h[k + 1:, k])
        if not len(below):
            continue
        pivot = k + 1 + int(below[0])
        if pivot != k + 1:
            h[[k + 1, pivot]] = h[[pivot, k + 1]]
            h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        factor = h[k + 2:, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2:] = (h[k + 2:] - factor[:, None] * h[k + 1]) % p
        h[:, k + 1] = (h[:, k + 1] + h[:, k + 2:] @ factor) % p
    # Row k is the polynomial of the leading k by k block, lowest power first.
    polys = np.zeros((size + 1, size + 1), dtype=np.int64)
    polys[0, 0] = 1
    for k in range(1, size + 1):
        weights = np.zeros(k, dtype=np.int64)
        chain = 1
        for i in range(k - 1, -1, -1):
            weights[i] = h[i, k - 1] * chain % p
            chain = chain * int(h[i, i - 1]) % p if i else 0
        polys[k, 1:] = polys[k - 1, :-1]
        polys[k] = (polys[k] - weights @ polys[:k]) % p
    return polys[size, ::-1]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients for a non-negative definite matrix of Python integers, leading one first.

    The primes are dealt out to tasks. Their number follows from a bound on the coefficients: the
    product of ``1 + eigenvalue`` is largest when all eigenvalues equal their mean.
    """
    size = len(matrix)
    bits = size * (int(np.trace(matrix)) // size + 2).bit_length() + 2
    primes = primes_below(MAX_PRIME, bits // (MAX_PRIME.bit_length() - 2) + 1)

    def reduce(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for p in batch.column(0).to_pylist():
                yield arrow_rows(["p", "residues"], [pa.int64(), pa.list_(pa.int64())], [[p], [polynomial_modulo(matrix, p)]])

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    table = spark.createDataFrame([(p,) for p in primes], "p long").repartition(tasks)
    value, modulus = [0] * (size + 1), 1
    for p, residues in table.mapInArrow(reduce, "p long, residues array<long>").toLocalIterator():
        inverse = pow(modulus, -1, p)
        value = [v + modulus * ((r - v) * inverse % p) for v, r in zip(value, residues, strict=True)]
        modulus *= p
    return [v - modulus if 2 * v > modulus else v for v in value]


def _roots_above(polynomial: list[int], t: int) -> int:
    """Roots larger than ``t`` of a polynomial that has only real roots."""
    c = list(polynomial)
    for last in range(len(c) - 1, 0, -1):
        for i in range(1, last + 1):
            c[i] += t * c[i - 1]
    signs = [v > 0 for v in c if v]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def _value(polynomial: list[int], t: int) -> int:
    total = 0
    for c in polynomial:
        total = total * t + c
    return total


def positive_roots(polynomial: list[int], most: int) -> list[tuple[int, int]]:
    """``(root, multiplicity)`` of the ``most`` largest positive roots, descending, in units of ``2**-PLACES``.

    Each root is rounded up to the next unit; roots within one unit count as one.
    """
    scaled = [c << (PLACES * i) for i, c in enumerate(polynomial)]
    top = (-polynomial[1] << PLACES) + 1  # the sum of all roots
    open_, found = [(0, top, _roots_above(scaled, 0), 0)], []
    while open_ and sum(m for _, m in found) < most:
        low, high, above_low, above_high = open_.pop()
        inside = above_low - above_high
        if not inside:
            continue
        if inside == 1:
            positive = _value(scaled, high) > 0
            while high - low > 1 and _value(scaled, high):
                middle = (low + high) // 2
                value = _value(scaled, middle)
                if value and (value > 0) != positive:
                    low = middle
                else:
                    high = middle
            found.append((high, 1))
        elif high - low == 1:
            found.append((high, inside))
        else:
            middle = (low + high) // 2
            above = _roots_above(scaled, middle)
            open_ += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found


def null_space(matrix: np.ndarray, root: int, multiplicity: int) -> np.ndarray:
    """Orthonormal eigenvectors (rows) of one eigenvalue, by inverse iteration."""
    size = len(matrix)
    with localcontext() as context:
        context.prec = DIGITS
        lu = np.array([[Decimal(int(v)) for v in row] for row in matrix], dtype=object)
        lu[np.arange(size), np.arange(size)] -= Decimal(root) / (1 << PLACES)
        tiny = max(abs(v) for v in lu.flat) * Decimal(10) ** (8 - DIGITS) or Decimal(1)
        order = np.arange(size)
        for k in range(size):
            pivot = k + int(np.argmax(np.abs(lu[k:, k])))
            lu[[k, pivot]], order[[k, pivot]] = lu[[pivot, k]], order[[pivot, k]]
            if abs(lu[k, k]) < tiny:
                lu[k, k] = tiny
            lu[k + 1:, k] /= lu[k, k]
            lu[k + 1:, k + 1:] -= lu[k + 1:, k:k + 1] * lu[k, k + 1:]
        start = np.random.default_rng(size).integers(1, 1000, (multiplicity, size))
        vectors = np.array([[Decimal(int(v)) for v in row] for row in start], dtype=object)
        for _ in range(3):
            for i, b in enumerate(vectors):
                x = b[order]
                for k in range(1, size):
                    x[k] -= lu[k, :k] @ x[:k]
                for k in range(size - 1, -1, -1):
                    x[k] = (x[k] - (lu[k, k + 1:] @ x[k + 1:] if k + 1 < size else 0)) / lu[k, k]
                x /= max(abs(v) for v in x)
                for _ in range(2):
                    for known in vectors[:i]:
                        x = x - known * (known @ x)
                vectors[i] = x / (x @ x).sqrt()
        return vectors.astype(np.float64)


def largest_eigenpairs(spark: SparkSession, matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest positive eigenvalues, descending, and their unit eigenvectors as rows.

    The matrix holds Python integers. Fewer pairs come back if fewer eigenvalues are positive. Every
    distinct eigenvalue is one row of a Spark job, so that their null spaces are found side by side.
    """
    roots = positive_roots(characteristic_polynomial(spark, matrix), most)
    if not roots:
        return np.zeros(0), np.zeros((0, len(matrix)))

    def solve(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in batch.column(0).to_pylist():
                vectors = null_space(matrix, *roots[at])
                yield arrow_rows(["at", "vector"], [pa.int32(), pa.list_(pa.float64())], [[at] * len(vectors), list(vectors)])

    tasks: DataFrame = spark.createDataFrame([(i,) for i in range(len(roots))], "at int").repartition(
        min(len(roots), spark.sparkContext.defaultParallelism))
    found = sorted(tasks.mapInArrow(solve, "at int, vector array<double>").collect(), key=lambda row: row.at)[:most]
    return np.array([roots[row.at][0] / (1 << PLACES) for row in found]), np.array([row.vector for row in found])

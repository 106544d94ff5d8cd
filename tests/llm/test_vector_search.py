"""The block-pruned search equals scoring every pair."""

import math

import numpy as np
import pytest

from rarewatch.llm import vector_search
from rarewatch.llm.vector_search import best_in_blocks, numbered, quantised, top_inner_products


def brute(vectors, queries, k):
    out = []
    for q in queries:
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items()
                        if i != q and len(v) == len(vectors[q]))
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def test_search_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CHUNK", 40)
    rng = np.random.default_rng(2)
    rows = [(i, [float(np.float32(x)) for x in rng.normal(size=5)]) for i in range(150)]
    rows += [(200, rows[0][1]), (201, rows[0][1]), (202, None), (203, []), (204, [1.0, None, 0.0, 0.0, 0.0]),
             (205, [math.nan] * 5), (206, [math.inf, 0.0, 0.0, 0.0, 0.0]), (None, rows[1][1]), (207, [1.0, 2.0]),
             (250, [3.0, -1.0])]
    table = spark.createDataFrame([(i, v, 7) for i, v in rows], "vec_id long, embedding array<float>, score int")
    ints = quantised(table, "embedding", 256)
    vectors = {i: [math.floor(256 * x) for x in v] for i, v in rows
               if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    assert {r.vec_id: r.x for r in ints.collect()} == vectors
    found = top_inner_products(ints, ints.where("vec_id % 50 = 0"), 5).collect()
    assert sorted(map(tuple, found)) == brute(vectors, [i for i in vectors if i % 50 == 0], 5)
    assert top_inner_products(ints.limit(0), ints, 5).count() == 0


def test_packed_vectors_are_not_broadcast(spark, capsys):
    table = spark.createDataFrame([(i, [i, 1]) for i in range(60)], "vec_id long, x array<long>")
    top_inner_products(table, table.where("vec_id % 50 = 0"), 5).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


@pytest.mark.parametrize("size", [3, 10**9])
def test_blocks_with_ties_and_large_values(size):
    rng = np.random.default_rng(4)
    vectors = rng.integers(-size, size, (60, 3))
    blocks = [(np.arange(b, b + 7)[: 60 - b], vectors[b:b + 7]) for b in range(0, 60, 7)]
    found = best_in_blocks(np.arange(60), vectors, blocks, 4)
    own = sorted((int(q), int(i), int(s)) for q, i, s in zip(*found))
    expected = brute({i: v.tolist() for i, v in enumerate(vectors)}, range(60), 4)
    assert own == sorted((q, i, s) for q, _, i, s in expected)


def test_rows_that_repeat_an_id(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CHUNK", 3)
    table = spark.createDataFrame([(0, [1]), (0, [1]), (0, [9]), *[(i, [i]) for i in range(1, 8)], (7, [7])], "vec_id long, x array<long>")
    rows = numbered(table)
    found = top_inner_products(rows, rows.where("vec_id = 0"), 4).collect()
    twice = [(0, 1, 0, 9), (0, 2, 7, 7), (0, 3, 7, 7), (0, 4, 6, 6)]
    assert sorted(map(tuple, found)) == sorted([*twice, *twice, (0, 1, 7, 63), (0, 2, 7, 63), (0, 3, 6, 54), (0, 4, 5, 45)])

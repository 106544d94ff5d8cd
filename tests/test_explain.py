"""Tree Shapley values: exact against brute-force coalitions on a small fitted ensemble, and they add up."""

import itertools
import math

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from rarewatch.operators import explain, model
from rarewatch.session import new_folder


def path_value(tree, x, coalition):
    """Expected tree output when features outside ``coalition`` follow both branches by cover."""
    nodes = tree["nodes"]

    def go(i):
        left, right, feat, thr, cover, value = nodes[i]
        if left < 0:
            return value
        if feat in coalition:
            return go(left) if x[feat] <= thr else go(right)
        lc, rc = nodes[left][4], nodes[right][4]
        return (lc * go(left) + rc * go(right)) / cover

    return go(0)


def brute_force(trees, x, n):
    phi = np.zeros(n)
    for t in trees:
        for i in range(n):
            others = [j for j in range(n) if j != i]
            for k in range(len(others) + 1):
                for s in itertools.combinations(others, k):
                    w = math.factorial(k) * math.factorial(n - k - 1) / math.factorial(n)
                    phi[i] += t["weight"] * w * (path_value(t, x, set(s) | {i}) - path_value(t, x, set(s)))
    return phi


@pytest.fixture(scope="module")
def small_model(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(400, 4))
    y = ((x[:, 0] + 0.5 * x[:, 1] * x[:, 2] + rng.normal(scale=0.5, size=400)) > 0.3).astype(int)
    rows = [(i, *map(float, x[i]), int(y[i])) for i in range(400)]
    df = spark.createDataFrame(rows, "id long, a double, b double, c double, d double, y int")
    trees = model.fit_trees(df, ["a", "b", "c", "d"], "y", model.TreeSettings(n_trees=5, depth=3, subsample=1.0,
                                                                             colsample=1.0, max_bins=32))
    path = new_folder(spark, "small-gbt")
    trees.write().overwrite().save(path)
    return df, trees, path


def test_contributions_match_brute_force_and_add_up(spark, small_model):
    df, trees, path = small_model
    ens = explain.collect_trees(spark, path)
    sample = df.filter(F.col("id") < 12)
    contrib = explain.shapley_values(sample, "id", ["a", "b", "c", "d"], ens).collect()
    got = {}
    for r in contrib:
        got.setdefault(r["id"], {})[r["feature"]] = r["contribution"]
    base = explain.expected_log_odds(ens)
    raw = VectorAssembler(inputCols=["a", "b", "c", "d"], outputCol="__features").transform(sample)
    m = trees.copy()
    m.setFeaturesCol("__features")
    margins = {r["id"]: r["m"] for r in m.transform(raw).select("id", vector_to_array("rawPrediction")[1].alias("m")).collect()}
    for r in sample.collect():
        x = [r["a"], r["b"], r["c"], r["d"]]
        want = 2.0 * brute_force(ens, x, 4)
        have = [got[r["id"]][f] for f in ("a", "b", "c", "d")]
        assert have == pytest.approx(list(want), abs=1e-9)
        assert base + sum(have) == pytest.approx(2.0 * margins[r["id"]], abs=1e-6)


def test_top_contributions_equal_ranked_values(spark, small_model):
    df, _, path = small_model
    ens = explain.collect_trees(spark, path)
    sample = df.filter(F.col("id") < 30)
    feats = ["a", "b", "c", "d"]
    long = explain.shapley_values(sample, "id", feats, ens).collect()
    by = {}
    for r in long:
        by.setdefault(r["id"], []).append((r["feature"], r["contribution"]))
    want = set()
    for i, vals in by.items():
        ranked = sorted(vals, key=lambda fv: (-abs(fv[1]), fv[0]))[:2]
        want |= {(i, f, round(v, 12), n) for n, (f, v) in enumerate(ranked, start=1)}
    got = {(r["id"], r["feature"], round(r["value"], 12), r["rank"])
           for r in explain.top_contributions(sample, "id", feats, ens, k=2).collect()}
    assert got == want

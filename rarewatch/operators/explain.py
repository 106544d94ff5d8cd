"""Explanations of a boosted tree ensemble: split gain per feature and exact tree Shapley values.

Trees are read from the model's saved node table: a bounded object the size of
the model, gathered once and shipped to executors. Contributions are the exact
Shapley values of the path-dependent expectation (the value a tree predicts when
features outside a coalition follow both branches in proportion to the training
cover). Each leaf's payoff depends only on the distinct features on its path
(at most the tree depth), so the values are summed leaf by leaf with a small
polynomial recursion, vectorised over a batch of rows with numpy. Contributions
are in log-odds units: twice the boosted margin.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rarewatch.session import ship_package


def node_table(spark: SparkSession, model_path: str) -> DataFrame:
    """One row per tree node: tree, weight, node id, children, split feature and threshold, gain, cover, value."""
    nodes = spark.read.parquet(f"{model_path}/data")
    weights = spark.read.parquet(f"{model_path}/treesMetadata").select(F.col("_1").alias("treeID"),
                                                                        F.col("_3").alias("tree_weight"))
    n = nodes.select("treeID", "nodeData.*")
    return n.join(weights, "treeID").select(
        "treeID", "tree_weight", "id", "leftChild", "rightChild", F.col("split.featureIndex").alias("feature"),
        F.try_element_at(F.col("split.leftCategoriesOrThreshold"), F.lit(1)).alias("threshold"), "gain",
        F.col("impurityStats")[0].alias("cover"), F.col("prediction").alias("value"))


def split_gain(spark: SparkSession, model_path: str, features: Sequence[str]) -> DataFrame:
    """Mean loss reduction (gain times weighted cover) of each used feature's splits, ranked descending."""
    nodes = node_table(spark, model_path).filter(F.col("leftChild") >= 0)
    names = spark.createDataFrame([(i, f) for i, f in enumerate(features)], "feature int, name string")
    g = nodes.groupBy("feature").agg(F.avg(F.col("gain") * F.col("cover")).alias("gain"))
    g = g.join(F.broadcast(names), "feature").select(F.col("name").alias("feature"), "gain")
    from pyspark.sql import Window

    w = Window.orderBy(F.col("gain").desc(), F.col("feature"))
    # One row per used feature, so this ordering window is small.
    return g.select("feature", "gain", F.row_number().over(w).cast("int").alias("rank"))


def collect_trees(spark: SparkSession, model_path: str) -> list[dict]:
    """The ensemble as plain arrays per tree (bounded by the model size)."""
    rows = node_table(spark, model_path).collect()
    by_tree: dict[int, list] = {}
    for r in rows:
        by_tree.setdefault(r["treeID"], []).append(r)
    trees = []
    for tid in sorted(by_tree):
        nodes = {r["id"]: r for r in by_tree[tid]}
        trees.append({"weight": float(by_tree[tid][0]["tree_weight"]), "nodes": {
            i: (r["leftChild"], r["rightChild"], r["feature"], r["threshold"], float(r["cover"]), float(r["value"]))
            for i, r in nodes.items()}})
    return trees


def leaf_paths(tree: dict) -> list[tuple[float, list[tuple[int, float, bool, float]]]]:
    """Per leaf: its value and the path steps (feature, threshold, goes_left, child cover / node cover)."""
    nodes = tree["nodes"]
    out = []

    def walk(i, path):
        left, right, feat, thr, cover, value = nodes[i]
        if left < 0:
            out.append((value, path))
            return
        lc, rc = nodes[left][4], nodes[right][4]
        walk(left, path + [(feat, thr, True, lc / cover if cover > 0 else 0.5)])
        walk(right, path + [(feat, thr, False, rc / cover if cover > 0 else 0.5)])

    walk(0, [])
    return out


def shapley_batch(x: np.ndarray, trees: list[dict], n_features: int) -> tuple[np.ndarray, float]:
    """Contributions (rows x features) in margin units and the expected margin, summed over trees."""
    n = x.shape[0]
    phi = np.zeros((n, n_features))
    base = 0.0
    for tree in trees:
        w = tree["weight"]
        for value, path in leaf_paths(tree):
            feats = sorted({f for f, _, _, _ in path})
            m = len(feats)
            a = {f: np.ones(n) for f in feats}
            b = {f: 1.0 for f in feats}
            for f, thr, left, r in path:
                follows = x[:, f] <= thr if left else x[:, f] > thr
                a[f] = a[f] * follows
                b[f] *= r
            base += w * value * math.prod(b.values())
            if m == 0:
                continue
            coef = [math.factorial(k) * math.factorial(m - k - 1) / math.factorial(m) for k in range(m)]
            for d in feats:
                poly = [np.ones(n)]
                for e in feats:
                    if e == d:
                        continue
                    nxt = [poly[0] * b[e]]
                    for k in range(1, len(poly)):
                        nxt.append(poly[k] * b[e] + poly[k - 1] * a[e])
                    nxt.append(poly[-1] * a[e])
                    poly = nxt
                total = sum(coef[k] * poly[k] for k in range(len(poly)))
                phi[:, d] += w * value * (a[d] - b[d]) * total
    return phi, base


CONTRIB_SCHEMA = T.StructType([T.StructField("row_key", T.LongType()), T.StructField("feature", T.StringType()),
                               T.StructField("contribution", T.DoubleType())])


def shapley_values(df: DataFrame, key: str, features: Sequence[str], trees: list[dict]) -> DataFrame:
    """(key, feature, contribution) for every row and feature, in log-odds units (2 x margin)."""
    ship_package(df.sparkSession)
    feats = list(features)

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf[feats].to_numpy(dtype=np.float64)
            phi, _ = shapley_batch(x, trees, len(feats))
            keys = np.repeat(pdf[key].to_numpy(dtype=np.int64), len(feats))
            yield pd.DataFrame({"row_key": keys, "feature": np.tile(np.array(feats, dtype=object), len(pdf)),
                                "contribution": 2.0 * phi.reshape(-1)})

    out = df.select(key, *feats).mapInPandas(run, CONTRIB_SCHEMA)
    return out.withColumnRenamed("row_key", key)


def expected_log_odds(trees: list[dict]) -> float:
    """The base value: expected log-odds under the path-dependent expectation."""
    total = 0.0
    for tree in trees:
        for value, path in leaf_paths(tree):
            total += tree["weight"] * value * math.prod(r for _, _, _, r in path)
    return 2.0 * total


TOP_SCHEMA = T.StructType([T.StructField("row_key", T.LongType()), T.StructField("feature", T.StringType()),
                           T.StructField("value", T.DoubleType()), T.StructField("rank", T.IntegerType())])


def top_contributions(df: DataFrame, key: str, features: Sequence[str], trees: list[dict], k: int = 5) -> DataFrame:
    """Per row, the ``k`` features with the largest absolute contribution (ties by name), ranked from 1.

    Computed in the same Arrow pass as the contributions, so no row is regrouped.
    """
    ship_package(df.sparkSession)
    feats = list(features)
    order = np.argsort(np.array(feats, dtype=object), kind="mergesort")
    names = np.array(feats, dtype=object)

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            phi = 2.0 * shapley_batch(pdf[feats].to_numpy(dtype=np.float64), trees, len(feats))[0]
            keys, fs, vs, rs = [], [], [], []
            for i, rk in enumerate(pdf[key].to_numpy(dtype=np.int64)):
                row = phi[i, order]
                pick = np.lexsort((np.arange(len(feats)), -np.abs(row)))[:k]
                for r, j in enumerate(pick, start=1):
                    keys.append(rk)
                    fs.append(names[order[j]])
                    vs.append(row[j])
                    rs.append(r)
            yield pd.DataFrame({"row_key": keys, "feature": fs, "value": vs, "rank": rs})

    return df.select(key, *feats).mapInPandas(run, TOP_SCHEMA).withColumnRenamed("row_key", key)

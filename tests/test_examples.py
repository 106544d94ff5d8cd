"""Worked examples: small tables built here, with known answers, including ties and one-class groups."""

import math

import pytest
from pyspark.sql import functions as F

from rarewatch.operators import calibration, metrics, prepare, thresholds


def scored(spark, rows, run="r"):
    return spark.createDataFrame([(run, "val", float(s), int(y)) for s, y in rows],
                                 "run_id string, split string, score double, label int")


FOUR = [(0.2, 0), (0.6, 0), (0.5, 1), (0.7, 1)]


def test_auc_and_average_precision(spark):
    m = metrics.ranking_metrics(scored(spark, FOUR), ["run_id"]).collect()[0]
    assert m["roc_auc"] == pytest.approx(0.75)
    assert m["avg_precision"] == pytest.approx(5 / 6)


def test_recall_floor_and_cost_thresholds(spark):
    df = scored(spark, FOUR)
    assert thresholds.recall_floor(df, ["run_id"], 0.85).collect()[0]["threshold"] == 0.5
    assert thresholds.min_cost(df, ["run_id"], 100, 1).collect()[0]["threshold"] == 0.5
    assert thresholds.min_cost(df, ["run_id"], 1, 100).collect()[0]["threshold"] == 0.7


def test_no_positives_fall_back_to_half(spark):
    df = scored(spark, [(i / 20, 0) for i in range(20)])
    r = thresholds.recall_floor(df, ["run_id"], 0.85).collect()[0]
    assert r["threshold"] == 0.5 and r["recall"] is None
    assert metrics.ranking_metrics(df, ["run_id"]).collect()[0]["roc_auc"] is None


def test_ties_count_half(spark):
    df = scored(spark, [(0.5, 1), (0.5, 0), (0.5, 0), (0.9, 1)])
    assert metrics.ranking_metrics(df, ["run_id"]).collect()[0]["roc_auc"] == pytest.approx((2 + 0.5 * 2) / 4)


def test_isotonic_knots(spark):
    df = scored(spark, [(0.2, 0), (0.5, 1), (0.6, 0), (0.7, 1)])
    k = sorted((r["score"], r["fitted"]) for r in calibration.isotonic_fit(df, ["run_id"]).collect())
    assert [f for _, f in k] == pytest.approx([0.0, 0.5, 0.5, 1.0])


def test_classify_is_inclusive(spark):
    df = spark.createDataFrame([(0.1, 0.5), (0.5, 0.5), (0.9, 0.5), (float("nan"), 0.5)], "score double, threshold double")
    assert [r["predicted"] for r in metrics.classify(df).collect()] == [0, 1, 1, 0]


def test_decision_metrics_from_counts(spark):
    df = spark.createDataFrame([(639, 835, 356, 2665)], "tp long, fp long, fn long, tn long")
    d = metrics.decision_columns(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn"))
    r = df.select(*[v.alias(k) for k, v in d.items()]).collect()[0]
    assert round(r["f1_fraud"], 6) == 0.517618
    assert round(r["precision_fraud"], 6) == 0.433514
    assert round(r["recall_fraud"], 6) == 0.642211
    assert round(r["f1_macro"], 6) == 0.667489


def test_perfect_scores_give_every_rate_one(spark):
    rows = [(0.55, 1), (0.05, 0), (0.45, 0), (0.95, 1), (0.75, 1), (0.15, 0), (0.35, 0)]
    df = scored(spark, rows)
    th = spark.createDataFrame([("r", 0.5)], "run_id string, threshold double")
    m = metrics.metric_suite(df, th, ["run_id"], threshold_keys=["run_id"]).collect()[0]
    assert m["support_fraud"] == 3
    for k in ("roc_auc", "avg_precision", "f1_fraud", "precision_fraud", "recall_fraud", "f1_macro"):
        assert m[k] == pytest.approx(1.0)


def test_split_sizes_match_published_counts():
    assert prepare.split_sizes(29965, 0.15, 0.15) == (20975, 4495, 4495)


def test_class_quotas_largest_remainder():
    q = prepare.class_quotas(5, {0: 2, 1: 2})
    assert sum(q.values()) == 5 and q[1] == 3


def test_scaler_example(spark):
    df = spark.createDataFrame([(0.0, 0.0), (100.0, 50.0), (200.0, 100.0)], "Time double, Amount double")
    params = prepare.fit_robust_scaler(df, ["Time", "Amount"])
    row = spark.createDataFrame([(100.0, 25.0)], "Time double, Amount double")
    out = prepare.apply_robust_scaler(row, params).collect()[0]
    assert (out["Time"], out["Amount"]) == (0.0, -0.5)


def test_zero_iqr_becomes_one(spark):
    df = spark.createDataFrame([(5.0,), (5.0,), (5.0,)], "x double")
    p = prepare.fit_robust_scaler(df, ["x"])[0]
    assert p.iqr == 1.0 and p.median == 5.0


def test_threshold_grid_marks_first_best(spark):
    df = scored(spark, FOUR)
    g = thresholds.threshold_grid(df, ["run_id"]).collect()
    assert len(g) == 99
    best = [r for r in g if r["is_best"]]
    assert len(best) == 1
    assert best[0]["f1"] == max(r["f1"] for r in g)
    assert not math.isnan(best[0]["threshold"])


@pytest.mark.parametrize("rows_per_bucket", [3, 17])
def test_isotonic_buckets_pool_like_one_pass(spark, rows_per_bucket):
    import random

    rnd = random.Random(4)
    # Made-up scores with ties and a noisy rising positive rate, in two runs.
    rows = [(run, round(rnd.random(), 2), int(rnd.random() < s)) for run in ("a", "b") for s in
            [rnd.random() for _ in range(400)]]
    df = spark.createDataFrame([(r, "val", s, y) for r, s, y in rows], "run_id string, split string, score double, label int")
    one = {(r["run_id"], r["score"]): r["fitted"] for r in calibration.isotonic_fit(df, ["run_id"]).collect()}
    many = {(r["run_id"], r["score"]): r["fitted"]
            for r in calibration.isotonic_fit(df, ["run_id"], rows_per_bucket=rows_per_bucket).collect()}
    assert one.keys() == many.keys()
    assert all(abs(one[k] - many[k]) < 1e-12 for k in one)
    for run in ("a", "b"):
        pts = sorted((s, y) for r, s, y in rows if r == run)
        xs = sorted({s for s, _ in pts})
        w = [sum(1 for s, _ in pts if s == x) for x in xs]
        wy = [sum(y for s, y in pts if s == x) for x in xs]
        for i, x in enumerate(xs):
            best = max(min(sum(wy[j:k + 1]) / sum(w[j:k + 1]) for k in range(i, len(xs))) for j in range(i + 1))
            assert many[(run, x)] == pytest.approx(best, abs=1e-12)

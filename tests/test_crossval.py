"""Folds, out-of-fold scores and what is decided on them, with few small trees and plain recounts."""

import statistics

import pytest
from pyspark.sql import functions as F

from rarewatch.operators import model, prepare
from rarewatch.plans import crossval, training
from rarewatch.profiles import CREDIT
from rarewatch.sources.tables import load

FEW = model.TreeSettings(n_trees=3, depth=3)


@pytest.mark.parametrize("sizes", [(103, 7), (20, 3), (1, 0), (0, 5)])
def test_fold_sizes_differ_by_at_most_one_in_each_class(spark, sizes):
    rows = [(i, int(i >= sizes[0])) for i in range(sum(sizes))]
    df = spark.createDataFrame(rows, "id long, y int")
    got = prepare.assign_folds(df, "y", "id").collect()
    assert sorted((r.id, r.y) for r in got) == rows
    for label, size in enumerate(sizes):
        counts = [sum(r.y == label and r.fold == f for r in got) for f in range(5)]
        assert sum(counts) == size and max(counts) - min(counts) <= 1
    again = prepare.assign_folds(df.repartition(7), "y", "id").collect()
    assert sorted(again) == sorted(got)


def test_gate_on_mean_metrics(spark, tables):
    got = {r.metric: r for r in crossval.cross_validated_gate(spark, tables, FEW).collect()}
    folder = training.cache_folder(spark, tables, "card-folds", ["card_txn"], settings=vars(FEW))
    scores = spark.read.parquet(f"{folder}/scores").toPandas()
    assert scores.txn_id.is_unique
    targets = {r.metric: r.target for r in load(spark, tables, "metric_targets").where("dataset = 'card'").collect()}
    assert {m: r.target for m, r in got.items()} == targets
    recalls = []
    for _, own in scores.groupby("fold"):
        positives = own[own.label == 1]
        recalls.append((positives.score >= positives.threshold).mean() if len(positives) else 0.0)
    r = got["recall_fraud"]
    assert (r.n_rows, r.folds) == (len(scores), len(recalls))
    assert r.mean_value == pytest.approx(statistics.mean(recalls)) and r.stddev_value == pytest.approx(statistics.stdev(recalls))
    assert r.passed == (r.mean_value >= r.target)
    assert spark.read.parquet(f"{folder}/metrics").count() == len(recalls)


def test_missing_values_leave_the_mean_and_fail_when_all_are_missing(spark):
    columns = "fold int, " + ", ".join(f"{m} double" for m in crossval.metrics.METRIC_NAMES)
    by_fold = spark.createDataFrame([(0, 0.5, None, *[0.0] * 6), (1, None, None, *[0.0] * 6), (2, 0.7, None, *[0.0] * 6)], columns)
    targets = spark.createDataFrame([("roc_auc", 0.6), ("roc_auc", 0.6), ("avg_precision", 0.0), ("f1_fraud", 0.0)],
                                    "metric string, target double")
    got = {r.metric: r for r in crossval.gate_on_means(by_fold, targets).collect()}
    assert got["roc_auc"].folds == 2 and got["roc_auc"].mean_value == pytest.approx(0.6)
    assert (got["avg_precision"].folds, got["avg_precision"].mean_value, got["avg_precision"].passed) == (0, None, False)
    assert got["f1_fraud"].passed  # equality passes


def test_fold_model_never_sees_its_fold(spark, data_root):
    rows, _ = crossval.distinct_rows(training.credit_input(spark, f"{data_root}/sf0.01"), CREDIT)
    rows = prepare.assign_folds(rows, CREDIT.label, CREDIT.key)
    spoilt = rows.withColumns({c: F.when(F.col("fold") == 2, F.lit(1e6)).otherwise(F.col(c)) for c in CREDIT.features})
    a, b = (crossval.fit_fold(r, 2, CREDIT, FEW, own_weight=True) for r in (rows, spoilt))
    assert (a.threshold, a.scaler, a.trees.toDebugString.split("\n")[1:]) == (b.threshold, b.scaler, b.trees.toDebugString.split("\n")[1:])


def test_group_rates_match_a_recount(spark, tables):
    got = {(r.attribute, r.group_value): r for r in crossval.default_model_fairness(spark, tables, FEW).collect()}
    folder = training.cache_folder(spark, tables, "credit-folds", ["credit_default"], settings=vars(FEW))
    scores = spark.read.parquet(f"{folder}/scores").drop("groups").toPandas()
    people = load(spark, tables, "credit_default").select("account_id", "x2", "x3", "x4", "x5").toPandas()
    both = scores.merge(people, on="account_id")
    assert len(both) == len(scores) > 0
    both["flag"] = both.score >= both.threshold
    both["x5"] = both.x5 // 10 * 10
    seen = 0
    for name, column in crossval.ATTRIBUTES.items():
        for value, own in both.groupby(column):
            r, bad, good = got[name, value], own[own.label == 1], own[own.label == 0]
            seen += 1
            assert (r.n_rows, r.n_defaults) == (len(own), len(bad)) and r.flagged_rate == pytest.approx(own.flag.mean())
            assert r.recall == (pytest.approx(bad.flag.mean()) if len(bad) else None)
            assert r.false_alarm_rate == (pytest.approx(good.flag.mean()) if len(good) else None)
    assert seen == len(got)

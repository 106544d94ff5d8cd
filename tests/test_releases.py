"""Release jobs with few small trees: splits, thresholds, comparisons and ranks against plain recounts."""

import logging
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rarewatch.operators import model
from rarewatch.plans import preparation, releases, training
from rarewatch.plans.evaluation import GateFailed
from rarewatch.profiles import CARD, CREDIT
from rarewatch.session import new_folder
from rarewatch.sources.tables import load

FEW = model.TreeSettings(n_trees=4, depth=3)


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.01"


def test_trees_do_not_depend_on_partitioning(spark, small):
    card = load(spark, small, "card_txn").where(releases.validate.valid_rows(CARD))
    one = model.fit_trees(card.coalesce(1).orderBy("Amount"), CARD.features, "Class", FEW)
    other = model.fit_trees(card.repartition(7), CARD.features, "Class", FEW)
    assert one.toDebugString.split("\n")[1:] == other.toDebugString.split("\n")[1:]


def test_trees_and_their_tasks_do_not_depend_on_session_settings(spark, small):
    card = load(spark, small, "card_txn").where(releases.validate.valid_rows(CARD))
    stages, before = spark.sparkContext.statusTracker(), spark.conf.get("spark.sql.shuffle.partitions")
    trees, tasks = [], []
    try:
        for partitions in (8, 60):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            group = f"trees-{partitions}"
            spark.sparkContext.setJobGroup(group, "fit few trees")
            trees.append(model.fit_trees(card, CARD.features, "Class", FEW).toDebugString.split("\n")[1:])
            ids = {i for job in stages.getJobIdsForGroup(group) for i in stages.getJobInfo(job).stageIds}
            found = [stages.getStageInfo(i) for i in ids]
            tasks.append(max(s.numTasks for s in found if s and "RandomForest" in s.name))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert trees[0] == trees[1] and tasks == [1, 1]


@pytest.mark.parametrize("values", [0, 1, 10**6, 10**9])
def test_tasks_and_their_size_grow_alike(values):
    parts = model.fit_partitions(values)
    assert parts >= 1 and abs(model.fit_partitions(100 * values) - 10 * parts) <= 10


def test_threshold_strategies(spark):
    scored = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.4), (0, 0.6), (1, 0.8), (0, 0.9)], "label int, score double")
    assert training.choose_threshold(scored, min_recall=0.5) == 0.8
    assert training.choose_threshold(scored, min_recall=1.0) == 0.4
    assert training.choose_threshold(scored, min_recall=1.5) == 0.4  # out of reach: the best F1
    assert training.choose_threshold(scored, "cost", miss_cost=10, alarm_cost=1) == 0.4
    assert training.choose_threshold(scored, "cost", miss_cost=1, alarm_cost=10) == 0.8
    assert training.choose_threshold(scored.where("label = 0"), "cost") == 0.5
    with pytest.raises(ValueError):
        training.choose_threshold(scored, "other")


def test_split_falls_back_without_a_time_column(spark, small, caplog):
    credit = training.credit_input(spark, small)
    with caplog.at_level(logging.WARNING, "rarewatch"):
        rows, _ = preparation.split_rows(credit, CREDIT, method="temporal")
    stratified, _ = preparation.split_rows(credit, CREDIT)
    assert "no time column" in caplog.text
    assert sorted(rows.select("account_id", "split").collect()) == sorted(stratified.select("account_id", "split").collect())


def test_forward_model_splits_by_time_and_minimises_cost(spark, small):
    got = {r.split: r for r in releases.train_forward_card_model(spark, small, FEW).collect()}
    assert set(got) == {"val", "test"} and got["val"].threshold == got["test"].threshold
    folder = training.cache_folder(spark, small, "card-forward", ["card_txn"], settings=vars(FEW))
    pipeline = model.ScoringPipeline.load(spark, f"{folder}/pipeline")
    rows = training.scored_splits(spark, folder, pipeline, CARD, ("val", "test")).toPandas()
    for split, own in rows.groupby("split"):
        def cost(t):
            return 10 * int(((own.score < t) & (own.label == 1)).sum()) + int(((own.score >= t) & (own.label == 0)).sum())
        assert (got[split].n_rows, got[split].support_fraud) == (len(own), int(own.label.sum()))
        assert got[split].cost == cost(got[split].threshold)
        if split == "val":
            assert got[split].threshold == min((cost(t), t) for t in own.score.unique())[1]
    times = spark.read.parquet(f"{folder}/prepared/splits").groupBy("split").agg(F.min("Time"), F.max("Time")).collect()
    span = {r[0]: r[1:] for r in times}
    assert span["train"][1] <= span["val"][0] and span["val"][1] <= span["test"][0]


def test_challenger_and_champion_score_in_one_scan_as_alone(spark, small):
    got = releases.retrain_against_champion(spark, small, FEW, min_gain=-1.0).first()
    folder = releases.fit_card_pair(spark, small, FEW)  # found again, not fitted again
    pair = {n: model.ScoringPipeline.load(spark.newSession(), f"{folder}/{n}") for n in ("champion", "challenger")}
    assert pair["champion"].scaler != pair["challenger"].scaler
    splits = spark.read.parquet(f"{folder}/splits")
    train = splits.where("split = 'train'").orderBy("Time", "txn_id").select("older").collect()
    assert [r.older for r in train] == [i < len(train) // 2 for i in range(len(train))]
    holdout = splits.where("split = 'test'")
    both = {r.txn_id: r for r in model.side_by_side(holdout, pair, ["txn_id", "Class"]).collect()}
    f1 = {}
    for name, pipeline in pair.items():
        alone = pipeline.score(holdout, keep=["txn_id"]).collect()
        assert {r.txn_id: r.fraud_probability for r in alone} == {i: r[name] for i, r in both.items()}
        hits = [(r.is_fraud, both[r.txn_id].Class) for r in alone]
        caught = sum(a and b == 1 for a, b in hits)
        f1[name] = 2 * caught / max(1, sum(a for a, _ in hits) + sum(b for _, b in hits))
    assert got.n_test == len(both) and got.support_fraud == sum(r.Class for r in both.values())
    assert (got.champion_f1, got.challenger_f1) == (pytest.approx(f1["champion"]), pytest.approx(f1["challenger"]))
    assert got.delta_f1 == pytest.approx(f1["challenger"] - f1["champion"], abs=1e-6)
    assert got.passed == (got.delta_f1 >= 0) and got.promoted
    stages = spark.read.parquet(f"{folder}/../registry/stages").where(F.col("run_id").isin(*[p.version for p in pair.values()]))
    assert {(r.run_id, r.stage) for r in stages.collect()} == {
        (pair["challenger"].version, "Production"), (pair["champion"].version, "Archived")}


def test_release_counts_rows_and_gates(spark, small):
    out = new_folder(spark, "release-test")
    got = {r.metric: r for r in releases.release_default_model(spark, small, FEW, out_dir=out).collect()}
    raw = load(spark, small, "credit_default").toPandas()
    flags = raw.default_flag.map(lambda v: str(v).strip() if v is not None else None)
    valid = flags.isin(["0", "1"]) & np.isfinite(raw[list(CREDIT.features)].astype(float)).all(axis=1)
    n = len(raw[valid].assign(flag=flags).drop_duplicates([*CREDIT.features, "flag"]))
    test = math.ceil(0.15 * n)
    val = math.ceil(0.15 / 0.85 * (n - test))
    targets = load(spark, small, "metric_targets").where("dataset = 'credit'").collect()
    assert set(got) == {t.metric for t in targets}
    for r in got.values():
        assert (r.n_invalid, r.n_train, r.n_val, r.n_test) == (int((~valid).sum()), n - test - val, val, test)
        assert r.passed == (r.value is not None and r.value >= r.target)
    assert spark.read.parquet(f"{out}/invalid").where(F.size("reasons") == 0).count() == 0
    if not all(r.passed for r in got.values()):
        with pytest.raises(GateFailed):
            releases.release_default_model(spark, small, FEW, fail=True)


def test_triage_ranks_every_unlabelled_transaction(spark, tables):
    got = releases.triage_unlabelled_transactions(spark, tables, FEW).toPandas()
    features = load(spark, tables, "chain_txn_features").toPandas()
    classes = load(spark, tables, "chain_txn_classes").toPandas()
    known = set(classes[classes["class"] != "unknown"].txId)
    assert sorted(got.txId) == sorted(features[~features.txId.isin(known)].txId)
    assert got.illicit_probability.between(0, 1).all()
    expected = got.illicit_probability.rank(method="min", ascending=False).astype(int)
    assert (got["rank"] == expected).all()
    assert (got.is_illicit == (got.illicit_probability >= got.threshold_used)).all()
    assert got.threshold_used.nunique() == got.model_version.nunique() == 1

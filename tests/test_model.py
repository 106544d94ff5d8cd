"""The fitted scoring pipeline: reload gives identical scores, column order does not matter, missing columns fail."""

import pytest
from pyspark.sql import functions as F

from rarewatch.operators import calibration, model, prepare
from rarewatch.operators.validate import MissingColumns
from rarewatch.plans.preparation import prepare_splits
from rarewatch.profiles import CARD
from rarewatch.session import new_folder
from rarewatch.sources.tables import load

SMALL = model.TreeSettings(n_trees=8, depth=3)


@pytest.fixture(scope="module")
def fitted(spark, data_root):
    tables = f"{data_root}/sf0.01"
    prep = prepare_splits(load(spark, tables, "card_txn"), CARD, None)
    trees = model.fit_trees(prep.table.filter("split = 'train'"), CARD.features, "Class", SMALL)
    knots = [(0.0, 0.0), (0.01, 0.2), (0.5, 0.6), (0.9, 0.95)]
    pipe = model.ScoringPipeline(CARD.features, prep.scaler, trees, 0.3, "v-test", knots, CARD.non_negative)
    return tables, prep, pipe


def test_reload_scores_identically(spark, fitted):
    tables, _, pipe = fitted
    path = new_folder(spark, "pipeline-test")
    pipe.save(path)
    again = model.ScoringPipeline.load(spark, path)
    rows = load(spark, tables, "card_txn").na.drop(subset=list(CARD.features)).filter(
        " AND ".join(f"NOT isnan({c})" for c in CARD.features))
    a = {r["txn_id"]: r["fraud_probability"] for r in pipe.score(rows, keep=["txn_id"]).collect()}
    b = {r["txn_id"]: r["fraud_probability"] for r in again.score(rows, keep=["txn_id"]).collect()}
    assert a == b and again.threshold == 0.3 and again.version == "v-test"


def test_column_order_and_missing_columns(spark, fitted):
    tables, _, pipe = fitted
    rows = load(spark, tables, "card_txn").limit(50).na.fill(0.0)
    shuffled = rows.select("txn_id", *reversed(CARD.features))
    a = sorted(map(tuple, pipe.score(rows, keep=["txn_id"]).collect()))
    b = sorted(map(tuple, pipe.score(shuffled, keep=["txn_id"]).collect()))
    assert a == b
    with pytest.raises(MissingColumns) as err:
        pipe.score(rows.drop("V14", "Amount"), keep=["txn_id"])
    assert "V14" in str(err.value) and "Amount" in str(err.value)


def test_literal_knots_equal_table_calibration(spark):
    knots = [(0.1, 0.0), (0.4, 0.25), (0.6, 0.25), (0.8, 1.0)]
    scores = [0.0, 0.1, 0.25, 0.4, 0.5, 0.6, 0.7, 0.8, 0.95]
    df = spark.createDataFrame([("r", s) for s in scores], "run_id string, score double")
    kn = spark.createDataFrame([("r", s, f) for s, f in knots], "run_id string, score double, fitted double")
    a = {r["score"]: r["calibrated"] for r in calibration.isotonic_apply(df, kn, ["run_id"]).collect()}
    b = {r["score"]: r["c"] for r in model.apply_knots(df, "score", knots, "c").collect()}
    assert a == pytest.approx(b) and b[0.25] == pytest.approx(0.125) and b[0.0] == 0.0 and b[0.95] == 1.0


def test_ends_of_flat_pieces_give_the_same_map(spark):
    scored = spark.createDataFrame([("r", i / 40, int(i * 7 % 11 < i / 5)) for i in range(41)], "run_id string, score double, label int")
    knots = calibration.isotonic_fit(scored, ["run_id"])
    ends = calibration.flat_ends(knots, ["run_id"])
    assert ends.count() < knots.count() == 41
    rows = spark.createDataFrame([("r", i / 97) for i in range(-5, 110)], "run_id string, score double")
    full, short = ({r.score: r.calibrated for r in calibration.isotonic_apply(rows, k, ["run_id"]).collect()} for k in (knots, ends))
    assert full == pytest.approx(short, abs=1e-12)


def test_prepare_stage_sizes(spark, fitted):
    _, prep, _ = fitted
    t = prep.table
    n = t.count()
    train, val, test = prepare.split_sizes(n)
    got = {r["split"]: r["count"] for r in t.groupBy("split").count().collect()}
    assert got == {"train": train, "val": val, "test": test}
    per_class = {r["Class"]: r["count"] for r in t.filter("split = 'train'").groupBy("Class").count().collect()}
    base = {r["Class"]: r["count"] for r in t.filter("in_baseline").groupBy("Class").count().collect()}
    assert base == {c: round(0.2 * k) for c, k in per_class.items() if round(0.2 * k) > 0}
    assert t.filter(F.col("split") != "train").filter("in_baseline").count() == 0
    med = {p.column: p.median for p in prep.scaler}
    assert set(med) == {"Time", "Amount"}


def test_isotonic_calibrated_training_keeps_recall_floor(spark, fitted):
    from rarewatch.plans.training import fit_pipeline

    _, prep, _ = fitted
    pipe, row = fit_pipeline(prep.table, CARD, prep.scaler, SMALL, calibrate="isotonic")
    r = row.collect()[0]
    ys = [f for _, f in pipe.knots]
    assert ys == sorted(ys) and all(0.0 <= y <= 1.0 for y in ys)
    if r["support_fraud"]:
        assert r["recall_fraud"] >= 0.85


def test_prepare_stage_written_splits(spark, data_root):
    out = new_folder(spark, "prepared-test")
    prep = prepare_splits(load(spark, f"{data_root}/sf0.01", "card_txn"), CARD, out)
    n = prep.table.count()
    train, val, test = prepare.split_sizes(n)
    got = {r["split"]: r["count"] for r in spark.read.parquet(f"{out}/splits").groupBy("split").count().collect()}
    assert got == {"train": train, "val": val, "test": test}
    assert spark.read.parquet(f"{out}/baseline").count() == prep.table.filter("in_baseline").count() > 0
    assert {r["column"] for r in spark.read.parquet(f"{out}/scaler").collect()} == {"Time", "Amount"}
    assert prep.table.columns == ["txn_id", *CARD.features, "Class", "split", "in_baseline"]


def test_fitted_models_serve_later_sessions(spark, data_root, monkeypatch, tmp_path):
    from rarewatch.plans import training

    tables, few = f"{data_root}/sf0.001", model.TreeSettings(n_trees=2, depth=2)
    spark.conf.set("spark.rarewatch.models", str(tmp_path))
    try:
        folder, first = training.card_model(spark, tables, few)
    finally:
        spark.conf.unset("spark.rarewatch.models")
    assert folder.startswith(str(tmp_path))
    later = spark.newSession()
    later.conf.set("spark.rarewatch.models", str(tmp_path))
    monkeypatch.setattr(training, "train_stage", None)  # fitting again would fail
    again, second = training.card_model(later, tables, few)
    assert (again, second.version, second.threshold) == (folder, first.version, first.threshold)

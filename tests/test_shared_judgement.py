"""Calibrated thresholds and reliability, shared-threshold comparison and weekly stability, against plain computations."""

import math

import pandas as pd
import pytest
from rarewatch.plans import evaluation


def _judge(rows: pd.DataFrame, threshold: float) -> tuple[float, float, float]:
    flagged, bad = rows.score >= threshold, rows.label == 1
    tp = (flagged & bad).sum()
    precision, recall = tp / max(flagged.sum(), 1), tp / max(bad.sum(), 1)
    return 2 * tp / max(flagged.sum() + bad.sum(), 1), precision, recall


def test_calibrated_threshold_and_reliability(spark, tables):
    cal = evaluation._calibrated_scores(spark, tables).toPandas()
    got = {r.run_id: r for r in evaluation.threshold_then_holdout_calibrated(spark, tables).collect()}
    curve = evaluation.calibrated_reliability(spark, tables).toPandas()
    assert set(got) == set(cal[cal.split == "val"].run_id) & set(cal[cal.split == "test"].run_id)
    for run, r in got.items():
        val, test = (cal[(cal.run_id == run) & (cal.split == s)] for s in ("val", "test"))
        reached = [s for s in val.score.unique() if _judge(val, s)[2] >= 0.85]
        assert r.threshold == (max(reached) if (val.label == 1).any() else 0.5)
        assert (r.f1, r.precision, r.recall) == pytest.approx(_judge(test, r.threshold))
        mine = curve[curve.run_id == run]
        assert mine.rows.sum() == len(test) == r.tp + r.fp + r.fn + r.tn
        assert ((mine.mean_score >= mine.tenth / 10 - 1e-9) & (mine.mean_score <= (mine.tenth + 1) / 10)).all()


def test_both_runs_are_judged_at_the_challengers_threshold(spark, tables):
    test = evaluation._scored(spark, tables, "test").toPandas()
    runs = evaluation.load(spark, tables, "model_runs").toPandas().set_index("run_id")
    got = evaluation.champion_challenger_shared_threshold(spark, tables).collect()
    expected = set()
    for _, same in runs.groupby("dataset"):
        champion = same[same.stage == "Production"].sort_values("version").tail(1)
        if len(champion) and champion.index[0] in set(test.run_id):
            expected |= set(same[same.version > champion.version.iloc[0]].index) & set(test.run_id)
    assert {r.challenger_run_id for r in got} == expected
    for r in got:
        own = runs.threshold[r.challenger_run_id]
        assert r.threshold == (0.5 if pd.isna(own) else own)
        new, old = (_judge(test[test.run_id == x], r.threshold) for x in (r.challenger_run_id, r.champion_run_id))
        assert (r.delta_f1, r.delta_precision, r.delta_recall) == pytest.approx([a - b for a, b in zip(new, old)], abs=1e-6)
        assert r.passed == (r.delta_f1 >= 0)

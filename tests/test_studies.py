"""The chain backtest with few small trees, against a recount of its own scores."""

from rarewatch.operators import model
from rarewatch.plans import training

FEW = model.TreeSettings(n_trees=2, depth=2)


def test_backtest_counts_each_later_step(spark, data_root):
    chain = f"{data_root}/odd"  # has missing features
    scored = training._backtest(spark, chain, FEW).collect()
    expected = {}
    for step in {r.time_step for r in scored if r.Class == 1}:
        rows = [r for r in scored if r.time_step == step]
        caught, flagged = sum(r.score >= 0.5 and r.Class == 1 for r in rows), sum(r.score >= 0.5 for r in rows)
        positives = sum(r.Class for r in rows)
        expected[step] = (len(rows), positives, caught / positives, caught / flagged if flagged else 0.0)
    assert expected and min(r.time_step for r in scored) > 34
    assert {r.time_step: tuple(r)[1:] for r in training.temporal_backtest(spark, chain, FEW).collect()} == expected

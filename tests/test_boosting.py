"""Boosting in one task: as many jobs for many trees as for few, and every tree fits the residuals of those before."""

from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import numpy as np
import pytest

from rarewatch.operators import explain, model
from rarewatch.session import ship_package

FEATURES = ["a", "b", "c"]
SETTINGS = model.TreeSettings(n_trees=6, depth=3, pos_weight=3.52)


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(900, 3)).round(2)
    y = (x[:, 0] * x[:, 1] + 0.3 * x[:, 2] + rng.normal(scale=0.3, size=900) > 0.5).astype(int)
    data = [(*map(float, v), int(label)) for v, label in zip(x, y)]
    return spark.createDataFrame(data + data[:50] * 4, "a double, b double, c double, y int")  # with copies


def test_more_trees_take_no_more_jobs(spark, rows):
    jobs = []
    try:
        for n in (3, 12):
            spark.sparkContext.setJobGroup(f"boost-{n}", "fit trees")
            fitted = model.fit_trees(rows, FEATURES, "y", SETTINGS.with_(n_trees=n))
            jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"boost-{n}")))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[0] == jobs[1]
    assert (fitted.getNumTrees, fitted.treeWeights) == (12, [1.0] + [0.05] * 11)


def test_fits_from_several_threads_ship_the_package_once():
    shipped = []
    session = SimpleNamespace(sparkContext=SimpleNamespace(addPyFile=shipped.append))
    with ThreadPoolExecutor(5) as pool:
        list(pool.map(ship_package, [session] * 5))
    assert len(shipped) == 1

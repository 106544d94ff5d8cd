"""The bucketed order primitives equal a plain sort, whatever the bucket size or partitioning."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rarewatch.operators import ordered, prepare


@pytest.fixture(scope="module")
def table(spark):
    rnd = random.Random(7)
    # Made-up rows: a hot group holding most rows, ties, and a small group.
    rows = [("hot", round(rnd.gauss(0, 1), 2), rnd.randint(0, 3)) for _ in range(3000)]
    rows += [("cold", float(i % 5), 1) for i in range(40)]
    df = spark.createDataFrame(rows, "g string, v double, w long")
    return df.groupBy("g", "v").agg(F.sum("w").alias("w"))


@pytest.mark.parametrize("rows_per_bucket", [None, 7, 250])
def test_running_totals_equal_window(spark, table, rows_per_bucket):
    got = ordered.running_totals(table.repartition(5), ["g"], "v", {"c": "w", "m": ("max", "w")},
                                 carry_next=["v"], rows_per_bucket=rows_per_bucket)
    w = Window.partitionBy("g").orderBy("v")
    want = table.select("g", "v", F.sum("w").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("c"),
                        F.max("w").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("m"),
                        F.lead("v").over(w).alias("next_v"))
    a = sorted((r["g"], r["v"], r["c"], r["m"], r["next_v"]) for r in got.collect())
    b = sorted((r["g"], r["v"], r["c"], r["m"], r["next_v"]) for r in want.collect())
    assert a == b


def test_descending_running_totals(spark, table):
    got = ordered.running_totals(table, ["g"], "v", {"c": "w"}, descending=True, carry_next=["v"], rows_per_bucket=9)
    pdf = table.toPandas().sort_values(["g", "v"], ascending=[True, False])
    pdf["c"] = pdf.groupby("g")["w"].cumsum()
    pdf["next_v"] = pdf.groupby("g")["v"].shift(-1)
    want = {(r.g, r.v): (r.c, None if np.isnan(r.next_v) else r.next_v) for r in pdf.itertuples()}
    assert {(r["g"], r["v"]): (r["c"], r["next_v"]) for r in got.collect()} == want


def test_exact_quantiles_match_numpy(spark):
    rnd = np.random.default_rng(3)
    vals = np.concatenate([rnd.normal(size=2001), np.full(500, 1.25)])
    df = spark.createDataFrame([(float(v),) for v in vals], "v double").repartition(6)
    q = ordered.exact_quantiles(df, None, "v", [0.25, 0.5, 0.75, 0.99])[None]
    for p in (0.25, 0.5, 0.75, 0.99):
        assert q[p] == pytest.approx(float(np.quantile(vals, p)), abs=1e-12)


def test_kth_keys_match_sort(spark):
    rows = [(i % 3, float(i % 17), i) for i in range(500)]
    df = spark.createDataFrame(rows, "g int, t double, id long").repartition(4)
    got = ordered.kth_keys(df, "g", ["t", "id"], {0: [0, 50, 166], 1: [10], 2: [165]})
    for (g, r), key in got.items():
        ordered_rows = sorted((t, i) for gg, t, i in rows if gg == g)
        assert key == ordered_rows[r]


def test_stratified_split_sizes_and_independence(spark):
    rows = [(i, 1 if i % 37 == 0 else 0) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, y int")
    a = prepare.stratified_split(df.repartition(3), "y", "id")
    b = prepare.stratified_split(df.repartition(7), "y", "id")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    counts = {(r["split"], r["y"]): r["count"] for r in a.groupBy("split", "y").count().collect()}
    train, val, test = prepare.split_sizes(3000)
    assert sum(v for (s, _), v in counts.items() if s == "test") == test
    assert sum(v for (s, _), v in counts.items() if s == "val") == val
    pos = sum(1 for _, y in rows if y == 1)
    tq = prepare.class_quotas(test, {0: 3000 - pos, 1: pos})
    assert counts[("test", 1)] == tq[1]


def test_per_class_sample_is_exact(spark):
    rows = [(i, i % 4 == 0) for i in range(1001)]
    df = spark.createDataFrame(rows, "id long, y boolean").withColumn("y", F.col("y").cast("int"))
    s = prepare.per_class_sample(df, "y", "id", 0.2)
    got = {r["y"]: r["count"] for r in s.filter("in_sample").groupBy("y").count().collect()}
    assert got == {0: round(0.2 * 750), 1: round(0.2 * 251)}


def test_fixed_sample_size(spark):
    df = spark.range(0, 2000).withColumnRenamed("id", "k")
    assert prepare.fixed_sample(df, "k", 500).count() == 500
    assert prepare.fixed_sample(df.limit(120), "k", 500).count() == 120


def test_positional_split_ties_broken_by_id(spark):
    rows = [(i, float(i // 10)) for i in range(100)]
    df = spark.createDataFrame(rows, "id long, t double")
    s = {r["id"]: r["split"] for r in prepare.positional_split(df, ["t", "id"]).collect()}
    assert [s[i] for i in range(100)] == ["train"] * 70 + ["val"] * 15 + ["test"] * 15


def test_ranks_with_values_of_more_copies_than_are_collected(spark, monkeypatch):
    from rarewatch.operators import ordered

    monkeypatch.setattr(ordered, "MAX_COLLECT", 50)
    # Mostly two values, with many rare ones between them and beyond.
    values = sorted([0.0] * 900 + [1.0] * 900 + [i / 1000 for i in range(1, 1000)] + [2.0 + i for i in range(300)])
    df = spark.createDataFrame([(v,) for v in values], "x double")
    ranks = [0, 899, 900, 1400, 1898, 1899, 2798, 2799, len(values) - 1]
    found = ordered.ranked_values(df, None, "x", {None: ranks})
    assert {r: v for (_, r), v in found.items()} == {r: values[r] for r in ranks}


def test_quantiles_and_cut_of_a_column_with_150000_copies(spark):
    from pyspark.sql import functions as F

    from rarewatch.operators.ordered import exact_quantiles, kth_keys

    df = spark.range(200_000).select("id", F.when(F.col("id") % 4 == 0, 1.0).otherwise(0.0).alias("x"))
    assert exact_quantiles(df, None, "x", [0.25, 0.5, 0.9])[None] == {"count": 200_000, 0.25: 0.0, 0.5: 0.0, 0.9: 1.0}
    assert kth_keys(df, None, ["x", "id"], {None: [149_999]}) == {(None, 149_999): (0.0, 199_999)}


def test_kth_keys_from_a_bracket_that_misses_the_rank(spark):
    df = spark.range(1000).select((F.col("id") * 3).alias("t"), "id")
    for bracket in ((0.0, 90.0), (2000.0, None), (1490.0, 1520.0), (None, None)):
        found = ordered.kth_keys(df, None, ["t", "id"], {0: [500]}, initial={(0, 500): bracket})
        assert found == {(None, 500): (1500, 500)}

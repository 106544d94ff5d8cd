"""Threshold choice on a score ladder: recall floor, best F1, least cost, grid, nearest point."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rarewatch.functions.columns import join_on, ratio
from rarewatch.operators.ladder import ladder

DEFAULT_THRESHOLD = 0.5


def recall_floor(scored: DataFrame, keys: Sequence[str], min_recall: float = 0.85, *,
                 score: str = "score", label: str = "label") -> DataFrame:
    """The largest distinct score whose recall reaches ``min_recall``; 0.5 without positives.

    Columns: keys, threshold, recall (null without positives).
    """
    lad = ladder(scored, keys, score, label)
    rec = F.col("tp") / F.col("P")
    ok = (F.col("P") > 0) & (rec >= F.lit(min_recall))
    best = F.max_by(F.struct(F.col(score).alias("s"), rec.alias("r")), F.when(ok, F.col(score)))
    out = lad.groupBy(*keys).agg(best.alias("b"), F.max(F.col("P")).alias("P"))
    return out.select(
        *keys,
        F.when(F.col("P") > 0, F.col("b.s")).otherwise(F.lit(DEFAULT_THRESHOLD)).cast("double").alias("threshold"),
        F.when(F.col("P") > 0, F.col("b.r")).cast("double").alias("recall"),
    )


def max_f1(scored: DataFrame, keys: Sequence[str], *, score: str = "score", label: str = "label",
           eps: float = 1e-8) -> DataFrame:
    """The score maximising 2pr/(p + r + eps); the lowest score wins ties. 0.5 and null without positives."""
    lad = ladder(scored, keys, score, label)
    p = F.col("tp") / (F.col("tp") + F.col("fp"))
    r = F.col("tp") / F.col("P")
    f1 = 2 * p * r / (p + r + F.lit(eps))
    lad = lad.withColumn("f1", F.when(F.col("P") > 0, f1))
    best = F.min_by(F.struct(F.col(score).alias("s"), F.col("f1").alias("f")),
                    F.struct((-F.col("f1")).alias("nf"), F.col(score).alias("s")))
    out = lad.groupBy(*keys).agg(best.alias("b"), F.max("P").alias("P"))
    return out.select(
        *keys,
        F.when(F.col("P") > 0, F.col("b.s")).otherwise(F.lit(DEFAULT_THRESHOLD)).cast("double").alias("threshold"),
        F.when(F.col("P") > 0, F.col("b.f")).cast("double").alias("f1"),
    )


def min_cost(scored: DataFrame, keys: Sequence[str], cost_fn: float = 10.0, cost_fp: float = 1.0, *,
             score: str = "score", label: str = "label") -> DataFrame:
    """The observed score minimising cost_fn*FN + cost_fp*FP; lowest wins ties; 0.5 and null without positives."""
    lad = ladder(scored, keys, score, label)
    cost = F.lit(float(cost_fn)) * (F.col("P") - F.col("tp")) + F.lit(float(cost_fp)) * F.col("fp")
    lad = lad.withColumn("cost", cost)
    best = F.min_by(F.struct(F.col(score).alias("s"), F.col("cost").alias("c")),
                    F.struct(F.col("cost"), F.col(score)))
    out = lad.groupBy(*keys).agg(best.alias("b"), F.max("P").alias("P"))
    return out.select(
        *keys,
        F.when(F.col("P") > 0, F.col("b.s")).otherwise(F.lit(DEFAULT_THRESHOLD)).cast("double").alias("threshold"),
        F.when(F.col("P") > 0, F.col("b.c")).cast("double").alias("cost"),
    )


def nearest_point(scored: DataFrame, thresholds: DataFrame, keys: Sequence[str], *, threshold_keys: Sequence[str],
                  score: str = "score", label: str = "label") -> DataFrame:
    """The precision-recall point at the distinct score nearest each group's threshold (lower on ties)."""
    lad = join_on(ladder(scored, keys, score, label), thresholds.select(*threshold_keys, "threshold"),
                  threshold_keys)
    dist = F.abs(F.col(score) - F.col("threshold"))
    pick = F.min_by(
        F.struct(F.col(score).alias("s"), (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
                 ratio(F.col("tp"), F.col("P")).alias("recall")),
        F.struct(dist, F.col(score)))
    out = lad.groupBy(*keys).agg(F.first("threshold").alias("threshold"), pick.alias("b"))
    return out.select(*keys, F.col("threshold").cast("double").alias("threshold"),
                      F.col("b.s").cast("double").alias("score"),
                      F.col("b.precision").cast("double").alias("precision"),
                      F.col("b.recall").cast("double").alias("recall"))


def grid_cell(score: str, steps: int = 100) -> F.Column:
    """Largest i in 0..steps-1 with i/steps <= score (0 below the first grid point)."""
    s = F.col(score)
    c0 = F.least(F.greatest(F.floor(s * steps), F.lit(0)), F.lit(steps - 1)).cast("int")
    up = F.when((c0 + 1 <= steps - 1) & ((c0 + 1) / F.lit(float(steps)) <= s), c0 + 1).otherwise(c0)
    return F.when(F.isnan(s), F.lit(0)).otherwise(
        F.when((up >= 1) & (up / F.lit(float(steps)) > s), up - 1).otherwise(up))


def threshold_grid(scored: DataFrame, keys: Sequence[str], steps: int = 100, eps: float = 1e-9, *,
                   score: str = "score", label: str = "label") -> DataFrame:
    """Precision, recall and F1 at thresholds i/steps, i = 1..steps-1, per group; marks the first best F1."""
    keys = list(keys)
    cells = scored.groupBy(*keys, grid_cell(score, steps).alias("cell")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    groups = cells.groupBy(*keys).agg(F.sum("pos").alias("P"))
    grid = groups.select(*keys, "P", F.explode(F.sequence(F.lit(1), F.lit(steps - 1))).alias("cell"))
    g = join_on(grid, cells, [*keys, "cell"], "left").fillna(0, ["pos", "neg"])
    w = Window.partitionBy(*keys).orderBy(F.col("cell").desc()).rowsBetween(Window.unboundedPreceding, 0)
    # Rows below the first grid point (cell 0) never count; cells 1.. accumulate from the top.
    g = g.withColumn("tp", F.sum("pos").over(w)).withColumn("fp", F.sum("neg").over(w))
    prec = F.col("tp") / (F.col("tp") + F.col("fp") + F.lit(eps))
    rec = F.col("tp") / (F.col("P") + F.lit(eps))
    g = g.withColumn("precision", prec).withColumn("recall", rec)
    g = g.withColumn("f1", 2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall") + F.lit(eps)))
    wg = Window.partitionBy(*keys)
    g = g.withColumn("__mx", F.max("f1").over(wg))
    g = g.withColumn("__best", F.min(F.when(F.col("f1") == F.col("__mx"), F.col("cell"))).over(wg))
    g = g.withColumn("is_best", F.col("cell") == F.col("__best"))
    return g.select(*keys, (F.col("cell") / F.lit(float(steps))).alias("threshold"), "precision", "recall", "f1",
                    "is_best")

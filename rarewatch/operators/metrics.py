"""Exact ranking and decision metrics, grouped by any keys.

ROC-AUC counts tied positive/negative pairs as half; average precision is the
step-wise sum of precision times recall gained at each distinct score. Both come
from one aggregate over the score ladder. Decision metrics compare each score
with a per-group threshold; a zero denominator gives 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarewatch.functions.columns import at_or_above, join_on, ratio, ratio0
from rarewatch.operators.ladder import ladder, score_steps

METRIC_NAMES = ("roc_auc", "avg_precision", "f1_fraud", "precision_fraud", "recall_fraud", "f1_macro",
                "support_fraud", "threshold")


def ranking_aggs(null_ap_without_negatives: bool = True) -> list[Column]:
    """Aggregates over ladder rows giving roc_auc, avg_precision, P and N."""
    P, N = F.first("P"), F.first("N")
    auc_num = F.sum(F.col("neg") * (F.col("tp") - F.col("pos") / 2.0))
    ap_num = F.sum(F.when(F.col("pos") > 0, F.col("pos") * F.col("tp") / (F.col("tp") + F.col("fp"))).otherwise(0.0))
    auc = F.when((P > 0) & (N > 0), auc_num / (P * N))
    ap_ok = (P > 0) & (N > 0) if null_ap_without_negatives else (P > 0)
    ap = F.when(ap_ok, ap_num / P)
    return [auc.alias("roc_auc"), ap.alias("avg_precision"), P.alias("n_positive"), N.alias("n_negative")]


def ranking_metrics(scored: DataFrame, keys: Sequence[str], *, null_ap_without_negatives: bool = True,
                    score: str = "score", label: str = "label") -> DataFrame:
    """roc_auc, avg_precision, n_positive, n_negative per group."""
    lad = ladder(scored, keys, score, label)
    return lad.groupBy(*keys).agg(*ranking_aggs(null_ap_without_negatives))


def confusion_counts(steps: DataFrame, keys: Sequence[str], threshold: str = "threshold",
                     score: str = "score") -> DataFrame:
    """tp, fp, fn, tn per group at each group's ``threshold`` column (on score steps)."""
    flag = at_or_above(score, threshold)
    return steps.groupBy(*keys).agg(
        F.sum(F.when(flag, F.col("pos")).otherwise(0)).alias("tp"),
        F.sum(F.when(flag, F.col("neg")).otherwise(0)).alias("fp"),
        F.sum(F.when(~flag, F.col("pos")).otherwise(0)).alias("fn"),
        F.sum(F.when(~flag, F.col("neg")).otherwise(0)).alias("tn"),
    )


def decision_columns(tp: Column, fp: Column, fn: Column, tn: Column) -> dict[str, Column]:
    """precision, recall and F1 for class 1, F1 for class 0 and their mean; 0 on zero denominators."""
    p1, r1 = ratio0(tp, tp + fp), ratio0(tp, tp + fn)
    p0, r0 = ratio0(tn, tn + fn), ratio0(tn, tn + fp)
    f1 = ratio0(2 * p1 * r1, p1 + r1)
    f0 = ratio0(2 * p0 * r0, p0 + r0)
    return {"precision_fraud": p1, "recall_fraud": r1, "f1_fraud": f1, "f1_class0": f0,
            "f1_macro": (f1 + f0) / 2.0}


def metric_suite(scored: DataFrame, thresholds: DataFrame, keys: Sequence[str], *, threshold_keys: Sequence[str],
                 score: str = "score", label: str = "label") -> DataFrame:
    """The standard metric row per group at the group's threshold.

    ``thresholds`` holds ``threshold_keys`` (a subset of ``keys``) and a
    ``threshold`` column. Duplicated rows count.
    """
    keys = list(keys)
    lad = ladder(scored, keys, score, label)
    rank = lad.groupBy(*keys).agg(*ranking_aggs(True))
    steps = join_on(lad.select(*keys, score, "pos", "neg"), thresholds.select(*threshold_keys, "threshold"),
                    threshold_keys)
    counts = confusion_counts(steps, keys, score=score).join(
        steps.groupBy(*keys).agg(F.first("threshold").alias("threshold")), keys)
    row = join_on(rank, counts, keys)
    d = decision_columns(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn"))
    return row.select(
        *keys,
        "roc_auc", "avg_precision",
        d["f1_fraud"].alias("f1_fraud"), d["precision_fraud"].alias("precision_fraud"),
        d["recall_fraud"].alias("recall_fraud"), d["f1_macro"].alias("f1_macro"),
        F.col("n_positive").cast("bigint").alias("support_fraud"),
        F.col("threshold").cast("double").alias("threshold"),
        "tp", "fp", "fn", "tn", "n_negative",
    )


def confusion_matrix(scored: DataFrame, thresholds: DataFrame, keys: Sequence[str], *, threshold_keys: Sequence[str],
                     score: str = "score", label: str = "label") -> DataFrame:
    """2x2 counts per group, raw and normalised per true class; empty cells present."""
    keys = list(keys)
    steps = join_on(score_steps(scored, keys, score, label), thresholds.select(*threshold_keys, "threshold"),
                    threshold_keys)
    c = confusion_counts(steps, keys, score=score)
    cells = F.array(
        F.struct(F.lit(0).alias("actual"), F.lit(0).alias("predicted"), F.col("tn").alias("count")),
        F.struct(F.lit(0).alias("actual"), F.lit(1).alias("predicted"), F.col("fp").alias("count")),
        F.struct(F.lit(1).alias("actual"), F.lit(0).alias("predicted"), F.col("fn").alias("count")),
        F.struct(F.lit(1).alias("actual"), F.lit(1).alias("predicted"), F.col("tp").alias("count")),
    )
    long = c.select(*keys, F.col("tn") + F.col("fp"), F.col("fn") + F.col("tp"), F.explode(cells).alias("cell"))
    long = long.toDF(*keys, "n0", "n1", "cell")
    n_actual = F.when(F.col("cell.actual") == 0, F.col("n0")).otherwise(F.col("n1"))
    return long.select(
        *keys,
        F.col("cell.actual").cast("int").alias("actual"),
        F.col("cell.predicted").cast("int").alias("predicted"),
        F.col("cell.count").cast("bigint").alias("count"),
        ratio(F.col("cell.count"), n_actual).alias("rate"),
    )


def classify(scored: DataFrame, threshold: str = "threshold", score: str = "score") -> DataFrame:
    """Adds ``predicted`` = 1 when score >= threshold (0 for NaN scores)."""
    return scored.withColumn("predicted", at_or_above(score, threshold).cast("int"))

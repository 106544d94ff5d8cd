"""Profiles of labelled tables: class balance, column summaries and class histograms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rarewatch.functions.columns import is_finite, ratio
from rarewatch.operators.ordered import APPROX_ACCURACY, exact_quantiles


def class_balance(df: DataFrame, label: str) -> DataFrame:
    """Rows per distinct label value (null and invalid values included), share, and negatives per positive."""
    counts = df.groupBy(F.col(label).cast("int").alias(label)).agg(F.count("*").alias("rows"))
    # The grouped table has one row per label value, so this window is small.
    w = Window.partitionBy()
    total = F.sum("rows").over(w)
    neg = F.sum(F.when(F.col(label) == 0, F.col("rows"))).over(w)
    pos = F.sum(F.when(F.col(label) == 1, F.col("rows"))).over(w)
    return counts.select(label, F.col("rows").cast("bigint").alias("rows"), ratio(F.col("rows"), total).alias("share"),
                         F.when(pos > 0, F.coalesce(neg, F.lit(0)) / pos).alias("ratio"))


def long_values(df: DataFrame, columns: Sequence[str], name: str = "feature") -> DataFrame:
    """Unpivot ``columns`` to (name, value) rows, keeping only non-null finite values."""
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias(name), F.col(f"`{c}`").cast("double").alias("value"))
                                         for c in columns])).alias("r")).select(f"r.{name}", "r.value")
    return long.filter(F.col("value").isNotNull() & is_finite("value"))


def describe_columns(df: DataFrame, columns: Sequence[str], *, exact: bool = True) -> DataFrame:
    """Count, mean, sample stddev, min, quartiles and max per column over its finite values."""
    long = long_values(df, columns)
    base = long.groupBy("feature").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.when(F.count("value") >= 2, F.stddev_samp("value")).alias("stddev"),
        F.min("value").alias("min"), F.max("value").alias("max"),
        *([] if exact else [F.percentile_approx("value", [0.25, 0.5, 0.75], 10 * APPROX_ACCURACY).alias("q")]))
    if exact:
        q = exact_quantiles(long, "feature", "value", [0.25, 0.5, 0.75])
        spark = df.sparkSession
        qdf = spark.createDataFrame([(c, d[0.25], d[0.5], d[0.75]) for c, d in q.items()],
                                    "feature string, q25 double, q50 double, q75 double")
        base = base.join(qdf, "feature", "left")
    else:
        base = base.select("*", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "feature string")
    out = names.join(base, "feature", "left")
    return out.select("feature", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"), "mean", "stddev",
                      "min", "q25", "q50", "q75", "max")


def class_histogram(df: DataFrame, label: str, value: str, *, bins: int = 59, cap_quantile: float = 0.99) -> DataFrame:
    """Per-class density over ``bins`` equal bins from 0 to the overall ``cap_quantile`` of ``value``.

    Each bin is closed on the left, the last also on the right; values outside
    [0, cap] are left out; each class's densities integrate to 1.
    """
    rows = df.filter(F.col(label).cast("double").isin(0.0, 1.0) & F.col(value).isNotNull() & is_finite(value))
    rows = rows.select(F.col(label).cast("int").alias(label), F.col(value).cast("double").alias("v"))
    q = exact_quantiles(rows, None, "v", [cap_quantile])
    spark = df.sparkSession
    if not q:
        return spark.createDataFrame([], f"{label} int, bin int, lower double, upper double, count bigint, density double")
    cap = q[None][cap_quantile]
    width = cap / bins
    inside = rows.filter((F.col("v") >= 0) & (F.col("v") <= F.lit(cap)))
    b0 = F.least(F.floor(F.col("v") / F.lit(width)), F.lit(bins - 1)).cast("int") if width > 0 else F.lit(0)
    b1 = F.when((b0 > 0) & (F.col("v") < b0 * F.lit(width)), b0 - 1).otherwise(b0)
    b2 = F.when((b1 < bins - 1) & (F.col("v") >= (b1 + 1) * F.lit(width)), b1 + 1).otherwise(b1)
    counts = inside.groupBy(label, b2.alias("bin")).count()
    classes = rows.select(label).distinct()
    grid = classes.select(label, F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    g = grid.join(counts, [label, "bin"], "left").fillna(0, ["count"])
    w = Window.partitionBy(label)
    n_class = F.sum("count").over(w)
    return g.select(label, "bin", (F.col("bin") * F.lit(width)).alias("lower"),
                    ((F.col("bin") + 1) * F.lit(width)).alias("upper"), F.col("count").cast("bigint").alias("count"),
                    F.try_divide(F.col("count").cast("double"), n_class * F.lit(width)).alias("density"))

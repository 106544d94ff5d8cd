"""Isotonic calibration: a least-squares non-decreasing map from score to label frequency.

Fitting runs pool-adjacent-violators (PAVA) in rounds. Rows are first counted per (group, distinct
score). Each round cuts a group's blocks, in order, into runs of bounded length and pools every run
in a task of its own; the cuts move by half a run from round to round, so blocks on both sides of a
cut meet next time. Pooling neighbours that violate the order gives the same solution in any
sequence, so the fit is done when no neighbours do. No task ever holds more than one run. Applying the map
interpolates linearly between the knots around each score, holds the end values
and clips to [0, 1].
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarewatch.functions.columns import join_on
from rarewatch.operators.ordered import ROWS_PER_BUCKET, running_totals
from rarewatch.session import checkpointed, ship_package


def pava_blocks(wy: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weighted PAVA over points in order. Returns (start index, sum wy, sum w) per block."""
    starts: list[int] = []
    sy: list[float] = []
    sw: list[float] = []
    for i in range(len(w)):
        starts.append(i)
        sy.append(float(wy[i]))
        sw.append(float(w[i]))
        while len(sw) > 1 and sy[-2] * sw[-1] >= sy[-1] * sw[-2]:
            y_last, w_last = sy.pop(), sw.pop()
            starts.pop()
            sy[-1] += y_last
            sw[-1] += w_last
    return np.asarray(starts, dtype=np.int64), np.asarray(sy), np.asarray(sw)


def _pool(keys: Sequence[str]):
    """Pool one run of blocks; the group's key columns and the run's number come first."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("lo", kind="mergesort").reset_index(drop=True)
        starts, wy, w = pava_blocks(pdf["wy"].to_numpy(), pdf["w"].to_numpy())
        return pdf.loc[starts, [*keys, "lo"]].assign(wy=wy, w=w)
    return run


def isotonic_fit(scored: DataFrame, keys: Sequence[str], score: str = "score", label: str = "label", *,
                 rows_per_bucket: int | None = None) -> DataFrame:
    """Knots per group: keys, score, fitted, rows (rows at that score; duplicates add weight)."""
    ship_package(scored.sparkSession)
    keys = list(keys)
    most = max(2, rows_per_bucket or ROWS_PER_BUCKET)
    steps = checkpointed(scored.filter(F.col(score).isNotNull() & ~F.isnan(score) & F.col(label).isNotNull())
                         .groupBy(*keys, F.col(score).cast("double").alias("lo"))
                         .agg(F.count("*").alias("rows"), F.sum(F.col(label).cast("double")).alias("wy")))
    blocks = steps.select(*keys, "lo", "wy", F.col("rows").cast("double").alias("w"))
    shift = 0
    while True:
        whole = blocks.count() <= most
        if whole:
            runs = blocks.withColumn("run", F.lit(0).cast("long"))
        else:
            placed = running_totals(blocks.withColumn("one", F.lit(1)), keys, "lo", {"place": "one"},
                                    rows_per_bucket=rows_per_bucket, written=True)
            runs = placed.withColumn("run", F.floor((F.col("place") - 1 + shift) / most))
        blocks = checkpointed(runs.select(*blocks.columns, "run").groupBy(*keys, "run").applyInPandas(_pool(keys), blocks.schema))
        if whole:
            break
        pairs = running_totals(blocks, keys, "lo", {"__w": "w"}, carry_next=["wy", "w"], rows_per_bucket=rows_per_bucket,
                               written=True)
        if pairs.where(F.col("wy") * F.col("next_w") >= F.col("next_wy") * F.col("w")).limit(1).count() == 0:
            break
        shift = most // 2 - shift
    # Fitted values rise with the score, so a score's value is the largest of the blocks that begin at or below it.
    fits = blocks.select(*keys, "lo", F.lit(0).alias("side"), (F.col("wy") / F.col("w")).alias("fit"), F.lit(None).cast("long").alias("rows"))
    asked = steps.select(*keys, "lo", F.lit(1).alias("side"), F.lit(None).cast("double").alias("fit"), "rows")
    out = running_totals(checkpointed(fits.unionByName(asked)), keys, ["lo", "side"], {"fitted": ("max", "fit")},
                         rows_per_bucket=rows_per_bucket, written=True)
    return out.where("side = 1").select(*keys, F.col("lo").alias("score"), "fitted", "rows")


def flat_ends(knots: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The knots at both ends of every flat piece of the map; those between them add nothing to it."""
    ends = knots.groupBy(*keys, "fitted").agg(F.array_distinct(F.array(F.min("score"), F.max("score"))).alias("s"))
    return ends.select(*keys, F.explode("s").alias("score"), "fitted")


def isotonic_apply(rows: DataFrame, knots: DataFrame, keys: Sequence[str], score: str = "score", *,
                   out: str = "calibrated", rows_per_bucket: int | None = None) -> DataFrame:
    """Calibrates ``rows`` with per-group ``knots`` (keys, score, fitted).

    Between knots the map is linear; below the first and above the last knot the
    end values hold; results are clipped to [0, 1]. Groups without knots get null.
    """
    keys = list(keys)
    targets = rows.select(*keys, F.col(score).cast("double").alias("__s")).distinct()
    kn = knots.select(*keys, F.col("score").alias("__s"), "fitted")
    u = (kn.select(*keys, "__s", F.lit(0).alias("__up"), F.lit(1).alias("__down"), F.col("__s").alias("__k"))
         .unionByName(targets.select(*keys, "__s", F.lit(1).alias("__up"), F.lit(0).alias("__down"),
                                     F.lit(None).cast("double").alias("__k"))))
    prev = running_totals(u, keys, ["__s", "__up"], {"__prev": ("max", "__k")}, rows_per_bucket=rows_per_bucket)
    nxt = running_totals(prev, keys, ["__s", "__down"], {"__next": ("min", "__k")}, descending=True,
                         rows_per_bucket=rows_per_bucket)
    t = nxt.filter(F.col("__up") == 1).select(*keys, "__s", "__prev", "__next")
    ka = kn.select(*keys, F.col("__s").alias("__prev"), F.col("fitted").alias("__fa"))
    kb = kn.select(*keys, F.col("__s").alias("__next"), F.col("fitted").alias("__fb"))
    t = join_on(join_on(t, ka, [*keys, "__prev"], "left"), kb, [*keys, "__next"], "left")
    a, b, fa, fb, s = F.col("__prev"), F.col("__next"), F.col("__fa"), F.col("__fb"), F.col("__s")
    interp = F.when(a.isNull(), fb).when(b.isNull(), fa).when(a == b, fa).otherwise(fa + (fb - fa) * (s - a) / (b - a))
    t = t.select(*keys, "__s", F.when(interp.isNotNull(), F.least(F.greatest(interp, F.lit(0.0)), F.lit(1.0))).alias(out))
    r = rows.withColumn("__s", F.col(score).cast("double"))
    return join_on(r, t, [*keys, "__s"], "left").drop("__s")

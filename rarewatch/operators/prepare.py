"""Deduplication, exact splits, seeded samples and the robust scaler.

Positional work (splits and samples of exact size) never numbers rows with a
global window. Rows are ordered by a seeded 64-bit hash of their id (or by time
for the chronological split); ``kth_keys`` finds the sort key at each cut rank
with a few bounded jobs, and each row's split is then a plain comparison with
those literal keys. The results do not depend on partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarewatch.functions.columns import is_finite
from rarewatch.operators.ordered import APPROX_ACCURACY, exact_quantiles, key_before, kth_keys

HASH = "__h"


def dedup_groups(df: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """One row per group of rows equal on ``columns`` (null = null, NaN = NaN, 0.0 = -0.0).

    Columns: ``key`` (smallest in the group), ``copies``. Copies of a hot row are
    combined on the map side before the shuffle.
    """
    return df.groupBy(*[F.col(f"`{c}`") for c in columns]).agg(
        F.min(key).alias(key), F.count("*").alias("copies")).select(key, "copies")


def dedup_exact(df: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """Rows of ``df`` with repeats on ``columns`` removed, keeping the smallest ``key`` of each group."""
    return df.groupBy(*[F.col(f"`{c}`") for c in columns]).agg(F.min(key).alias(key)).select(key, *columns)


def split_sizes(n: int, test: float = 0.15, val: float = 0.15) -> tuple[int, int, int]:
    """(train, val, test) sizes: test = ceil(test*n), val = ceil(val/(1-test) * (n - test)), train the rest."""
    n_test = math.ceil(test * n)
    n_val = math.ceil(val / (1.0 - test) * (n - n_test))
    return n - n_test - n_val, n_val, n_test


def class_quotas(size: int, class_counts: Mapping[int, int]) -> dict[int, int]:
    """``size`` shared among classes in proportion to their counts by largest remainder (ties to the higher class)."""
    n = sum(class_counts.values())
    if n == 0:
        return {c: 0 for c in class_counts}
    exact = {c: size * k / n for c, k in class_counts.items()}
    quota = {c: math.floor(v) for c, v in exact.items()}
    left = size - sum(quota.values())
    order = sorted(class_counts, key=lambda c: (-(exact[c] - quota[c]), -c))
    for c in order[:left]:
        quota[c] += 1
    return quota


def seeded_hash(key: str, seed: int, salt: int = 0) -> Column:
    """A 64-bit hash of the row id, fixed by the seed and independent of partitioning."""
    return F.xxhash64(F.lit(int(seed)), F.lit(int(salt)), F.col(key))


def hash_brackets(counts: Mapping[int, int], wanted: Mapping[int, Sequence[int]]) -> dict:
    """Per (class, rank) the range that almost surely holds the seeded hash at that rank, since hashes are spread evenly."""
    out = {}
    for c, ranks in wanted.items():
        for r in ranks:
            at = r / counts[c]
            slack = 6 * math.sqrt(at * (1 - at) / counts[c]) + 12 / counts[c]
            out[c, r] = ((at - slack - 0.5) * 2.0 ** 64 if at > slack else None,
                         (at + slack - 0.5) * 2.0 ** 64 if at + slack < 1 else None)
    return out


def _cut_expr(label: str | None, order: list[str], cuts: dict, plan: Mapping) -> Column:
    """Split name per row. ``plan`` maps a class (or None) to [(rank, name-before-rank), ..., (None, last name)]."""
    expr = None
    for g, steps in plan.items():
        in_group = (F.col(label).cast("int") == F.lit(g)) if label else F.lit(True)
        branch = F.lit(steps[-1][1])
        for rank, name in reversed(steps[:-1]):
            key = cuts.get((g, rank))
            if key is None:
                branch = F.lit(name)
            else:
                branch = F.when(key_before(order, key), F.lit(name)).otherwise(branch)
        expr = F.when(in_group, branch) if expr is None else expr.when(in_group, branch)
    return expr if expr is not None else F.lit(None).cast("string")


def stratified_split(df: DataFrame, label: str, key: str, *, test: float = 0.15, val: float = 0.15,
                     seed: int = 42, out: str = "split") -> DataFrame:
    """Seeded split with exact per-class sizes. Adds ``out`` with "train", "val" or "test".

    Test takes the first quota of each class in seeded-hash order, validation the
    next, train the rest.
    """
    counts = {int(r[0]): int(r[1]) for r in df.groupBy(F.col(label).cast("int")).count().collect()}
    n = sum(counts.values())
    _, n_val, n_test = split_sizes(n, test, val)
    tq, vq = class_quotas(n_test, counts), class_quotas(n_val, counts)
    h = df.withColumn(HASH, seeded_hash(key, seed))
    wanted = {c: [r for r in (tq[c], tq[c] + vq[c]) if r < counts[c]] for c in counts}
    cuts = kth_keys(h.withColumn("__cls", F.col(label).cast("int")), "__cls", [HASH, key], wanted,
                    initial=hash_brackets(counts, wanted))
    plan = {c: [(tq[c], "test"), (tq[c] + vq[c], "val"), (None, "train")] for c in counts}
    return h.withColumn(out, _cut_expr(label, [HASH, key], cuts, plan)).drop(HASH)


def positional_split(df: DataFrame, order: Sequence[str], *, test: float = 0.15, val: float = 0.15,
                     out: str = "split") -> DataFrame:
    """Chronological split: the last floor(test*n) rows in ``order`` are test, the floor(val*n) before them val."""
    order = list(order)
    n = df.count()
    k_test, k_val = math.floor(test * n), math.floor(val * n)
    ranks = [r for r in (n - k_test - k_val, n - k_test) if r < n]
    cuts = kth_keys(df, None, order, {0: ranks}) if ranks else {}
    cuts = {(0, r): v for (_, r), v in cuts.items()}
    plan = {0: [(n - k_test - k_val, "train"), (n - k_test, "val"), (None, "test")]}
    return df.withColumn(out, _cut_expr(None, order, {k: v for k, v in cuts.items()}, plan))


def per_class_sample(df: DataFrame, label: str, key: str, fraction: float, *, seed: int = 42, salt: int = 1,
                     out: str = "in_sample", where: Column | None = None) -> DataFrame:
    """Flags exactly round-half-even(fraction * c) rows of each class c, chosen by a seeded hash.

    With ``where`` only rows matching it are sampled (and counted); the others get false.
    """
    pool = df if where is None else df.filter(where)
    counts = {int(r[0]): int(r[1]) for r in pool.groupBy(F.col(label).cast("int")).count().collect()}
    quota = {c: round(fraction * k) for c, k in counts.items()}
    h = pool.withColumn(HASH, seeded_hash(key, seed, salt))
    wanted = {c: [quota[c]] for c in counts if quota[c] < counts[c]}
    cuts = kth_keys(h.withColumn("__cls", F.col(label).cast("int")), "__cls", [HASH, key], wanted,
                    initial=hash_brackets(counts, wanted)) if wanted else {}
    plan = {c: [(quota[c], "in"), (None, "out")] for c in counts}
    flag = _cut_expr(label, [HASH, key], cuts, plan) == F.lit("in")
    if where is not None:
        flag = where & F.coalesce(flag, F.lit(False))
    return df.withColumn(HASH, seeded_hash(key, seed, salt)).withColumn(out, flag).drop(HASH)


def assign_folds(df: DataFrame, label: str, key: str, folds: int = 5, *, seed: int = 42, out: str = "fold") -> DataFrame:
    """Adds ``out``, the row's fold from 0: within each class, seeded and of sizes that differ by at most 1."""
    counts = {int(r[0]): int(r[1]) for r in df.groupBy(F.col(label).cast("int")).count().collect()}
    ends = {c: [n * (i + 1) // folds for i in range(folds)] for c, n in counts.items()}
    h = df.withColumn(HASH, seeded_hash(key, seed, 4))
    wanted = {c: sorted({e for e in ends[c] if 0 < e < counts[c]}) for c in counts}
    cuts = kth_keys(h.withColumn("__cls", F.col(label).cast("int")), "__cls", [HASH, key], wanted,
                    initial=hash_brackets(counts, wanted))
    # A fold that ends at 0 holds no row of its class.
    plan = {c: [*[(e, str(i)) for i, e in enumerate(ends[c][:-1]) if e > 0], (None, str(folds - 1))] for c in counts}
    return h.withColumn(out, _cut_expr(label, [HASH, key], cuts, plan).cast("int")).drop(HASH)


def fixed_sample(df: DataFrame, key: str, n: int = 500, *, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) rows, the first in seeded-hash order; no single task gathers them."""
    h = df.withColumn(HASH, seeded_hash(key, seed, 2))
    cuts = kth_keys(h, None, [HASH, key], {0: [n]})
    if not cuts:
        return h.drop(HASH)
    cut = next(iter(cuts.values()))
    return h.filter(key_before([HASH, key], cut)).drop(HASH)


@dataclass(frozen=True)
class ScalerColumn:
    column: str
    median: float
    q1: float
    q3: float

    @property
    def iqr(self) -> float:
        d = self.q3 - self.q1
        return 1.0 if d == 0 else d


def _long_finite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").cast("double").alias("value"))
                                         for c in columns])).alias("r")).select("r.column", "r.value")
    return long.filter(F.col("value").isNotNull() & is_finite("value"))


def fit_robust_scaler(df: DataFrame, columns: Sequence[str], *, exact: bool = True) -> list[ScalerColumn]:
    """Median and quartiles of each column over its non-null finite values.

    Exact quartiles interpolate linearly at p*(m-1); the approximate form takes
    ``percentile_approx`` values with rank error below 1/APPROX_ACCURACY.
    """
    long = _long_finite(df, columns)
    if exact:
        q = exact_quantiles(long, "column", "value", [0.25, 0.5, 0.75])
        stats = {c: (d[0.5], d[0.25], d[0.75]) for c, d in q.items()}
    else:
        rows = long.groupBy("column").agg(
            F.percentile_approx("value", [0.25, 0.5, 0.75], 10 * APPROX_ACCURACY).alias("q")).collect()
        stats = {r["column"]: (r["q"][1], r["q"][0], r["q"][2]) for r in rows}
    return [ScalerColumn(c, *stats[c]) for c in columns if c in stats]


def scaler_frame(df_spark, params: Sequence[ScalerColumn]) -> DataFrame:
    """The fitted scaler as a table: column, median, q1, q3, iqr."""
    spark = df_spark.sparkSession if isinstance(df_spark, DataFrame) else df_spark
    return spark.createDataFrame([(p.column, p.median, p.q1, p.q3, p.iqr) for p in params],
                                 "column string, median double, q1 double, q3 double, iqr double")


def apply_robust_scaler(df: DataFrame, params: Sequence[ScalerColumn]) -> DataFrame:
    """(x - median) / iqr on the fitted columns; other columns unchanged. Null, NaN and infinities carry through."""
    return df.withColumns({p.column: (F.col(f"`{p.column}`") - F.lit(p.median)) / F.lit(p.iqr) for p in params})

"""Order-dependent primitives that never send a whole table or group to one task.

Spark's ``Window.orderBy`` without a partition key runs in a single task, and a
window partitioned by a key runs each key in one task, which fails when one key
holds most rows. The functions here give the same answers at any scale:

* ``running_totals`` splits the order range into buckets whose boundaries are
  frozen as literals, totals each (key, bucket), and adds the totals of earlier
  buckets to a local running sum.
* ``ranked_values`` finds exact order statistics by bracketing each wanted rank
  with ``percentile_approx``, counting exactly, and collecting only the few
  distinct values inside the bracket, refining the bracket while it has too many.
* ``kth_keys`` finds the full sort key of the row at a given rank, so a split by
  position becomes a pair of filters with no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark import StorageLevel
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rarewatch.functions.columns import join_on

ROWS_PER_BUCKET = 2_000_000
MAX_COLLECT = 100_000
APPROX_ACCURACY = 10_000
GRID = 64

_INF = float("inf")


def _order_exprs(cols: Sequence[str], descending: bool) -> list[Column]:
    return [F.col(c).desc() if descending else F.col(c).asc() for c in cols]


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: str | Sequence[str],
    sums: Mapping[str, str],
    *,
    descending: bool = False,
    carry_next: Sequence[str] = (),
    rows_per_bucket: int | None = None,
    written: bool = False,
) -> DataFrame:
    """Inclusive running sums within ``keys`` in the given order.

    ``df`` must hold one row per (keys, order) value. ``sums`` maps each output
    column to the column it accumulates, or to a pair (``"sum"``, ``"max"`` or
    ``"min"``, column) for a running maximum or minimum that ignores nulls.
    For each name in ``carry_next`` a column
    ``next_<name>`` holds that column's value on the following row of the same
    key (null on the last row). ``written`` says that ``df`` comes straight from
    files, as after a checkpoint, and need not be cached to be read twice.
    """
    keys = list(keys)
    order_cols = [order] if isinstance(order, str) else list(order)
    first = order_cols[0]
    rpb = rows_per_bucket or ROWS_PER_BUCKET
    if not written:
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
    n = df.count()
    n_buckets = max(1, math.ceil(n / rpb))
    if n_buckets > 1:
        probs = [i / n_buckets for i in range(1, n_buckets)]
        qs = df.approxQuantile(first, probs, 1.0 / (4 * n_buckets))
        inner = sorted({q for q in qs if q == q and abs(q) != _INF})
        if not inner:
            n_buckets = 1
    if n_buckets == 1:
        bucketed = df.withColumn("__bk", F.lit(0.0))
    else:
        bucketizer = Bucketizer(splits=[-_INF, *inner, _INF], inputCol="__bkin", outputCol="__bk",
                                handleInvalid="keep")
        bucketed = bucketizer.transform(df.withColumn("__bkin", F.col(first).cast("double"))).drop("__bkin")

    part = [*keys, "__bk"]
    w_rows = Window.partitionBy(*part).orderBy(*_order_exprs(order_cols, descending))
    w_run = w_rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sum_names = list(sums)
    spec = {s: (v if isinstance(v, tuple) else ("sum", v)) for s, v in sums.items()}
    agg_fn = {"sum": F.sum, "max": F.max, "min": F.min}

    if n_buckets > 1:
        if descending:
            first_row = F.max_by(F.struct(*carry_next), F.struct(*order_cols)) if carry_next else None
        else:
            first_row = F.min_by(F.struct(*carry_next), F.struct(*order_cols)) if carry_next else None
        aggs = [agg_fn[spec[s][0]](spec[s][1]).alias(f"__t_{s}") for s in sum_names]
        if first_row is not None:
            aggs.append(first_row.alias("__first"))
        totals = bucketed.groupBy(*part).agg(*aggs)
        wb = Window.partitionBy(*keys).orderBy(F.col("__bk").desc() if descending else F.col("__bk").asc())
        before = wb.rowsBetween(Window.unboundedPreceding, -1)
        cols = [*part] + [(F.coalesce(F.sum(f"__t_{s}").over(before), F.lit(0)) if spec[s][0] == "sum"
                           else agg_fn[spec[s][0]](f"__t_{s}").over(before)).alias(f"__o_{s}")
                          for s in sum_names]
        if first_row is not None:
            cols.append(F.lead("__first").over(wb).alias("__nextfirst"))
        offsets = totals.select(*cols)
        bucketed = join_on(bucketed, offsets, part)
    out = bucketed
    for s in sum_names:
        fn, src = spec[s]
        total = agg_fn[fn](src).over(w_run)
        if n_buckets > 1:
            o = F.col(f"__o_{s}")
            total = total + o if fn == "sum" else (F.greatest(total, o) if fn == "max" else F.least(total, o))
        out = out.withColumn(s, total)
    for c in carry_next:
        is_last = F.lead(F.lit(1)).over(w_rows).isNull()
        nxt = F.lead(c).over(w_rows)
        if n_buckets > 1:
            nxt = F.when(is_last, F.col("__nextfirst").getField(c)).otherwise(nxt)
        out = out.withColumn(f"next_{c}", nxt)
    drop = ["__bk"] + [f"__o_{s}" for s in sum_names] + (["__nextfirst"] if carry_next and n_buckets > 1 else [])
    return out.drop(*[d for d in drop if d in out.columns])


def _bracket_counts(df: DataFrame, group: str, value: str, brackets: list[dict]) -> list[tuple[int, ...]]:
    """Rows below, inside, at the low end and at the high end of each bracket {g, lo, hi}, and about how many distinct values it has."""
    spark = df.sparkSession
    rows = [(i, b["g"], b["lo"], b["hi"]) for i, b in enumerate(brackets)]
    bt = spark.createDataFrame(rows, f"tid int, __g {df.schema[group].dataType.simpleString()}, lo double, hi double")
    bt = bt.groupBy("__g").agg(F.collect_list(F.struct("tid", "lo", "hi")).alias("__br"))
    v = F.col(value).cast("double")
    joined = df.join(F.broadcast(bt), df[group].eqNullSafe(bt["__g"])).select(v.alias("__v"), F.explode("__br").alias("b"))
    lo, hi = F.col("b.lo"), F.col("b.hi")
    below = lo.isNotNull() & (F.col("__v") < lo)
    inside = (lo.isNull() | (F.col("__v") >= lo)) & (hi.isNull() | (F.col("__v") <= hi))
    res = joined.groupBy(F.col("b.tid").alias("tid")).agg(F.count_if(below).alias("below"),
                                                           F.count_if(inside).alias("inside"),
                                                           F.count_if(F.col("__v") == lo), F.count_if(F.col("__v") == hi),
                                                           F.approx_count_distinct(F.when(inside, F.col("__v")))).collect()
    got = {r["tid"]: tuple(r)[1:] for r in res}
    return [got.get(i, (0, 0, 0, 0, 0)) for i in range(len(brackets))]


def _inside_values(df: DataFrame, group: str, value: str, brackets: list[dict]) -> dict[int, list[tuple[float, int]]]:
    """Distinct values and their counts inside each bracket, sorted ascending."""
    spark = df.sparkSession
    rows = [(i, b["g"], b["lo"], b["hi"]) for i, b in enumerate(brackets)]
    bt = spark.createDataFrame(rows, f"tid int, __g {df.schema[group].dataType.simpleString()}, lo double, hi double")
    bt = bt.groupBy("__g").agg(F.collect_list(F.struct("tid", "lo", "hi")).alias("__br"))
    v = F.col(value).cast("double")
    joined = df.join(F.broadcast(bt), df[group].eqNullSafe(bt["__g"])).select(v.alias("__v"), F.explode("__br").alias("b"))
    lo, hi = F.col("b.lo"), F.col("b.hi")
    inside = (lo.isNull() | (F.col("__v") >= lo)) & (hi.isNull() | (F.col("__v") <= hi))
    res = (joined.filter(inside).groupBy(F.col("b.tid").alias("tid"), F.col("__v").alias("v")).count().collect())
    out: dict[int, list[tuple[float, int]]] = {}
    for r in res:
        out.setdefault(r["tid"], []).append((r["v"], r["count"]))
    for vals in out.values():
        vals.sort()
    return out


def _refine(df: DataFrame, group: str, value: str, brackets: list[dict], todo: list[int]) -> None:
    """Narrow wide brackets with an approximate grid of the values inside them."""
    spark = df.sparkSession
    rows = [(i, brackets[i]["g"], brackets[i]["lo"], brackets[i]["hi"]) for i in todo]
    bt = spark.createDataFrame(rows, f"tid int, __g {df.schema[group].dataType.simpleString()}, lo double, hi double")
    bt = bt.groupBy("__g").agg(F.collect_list(F.struct("tid", "lo", "hi")).alias("__br"))
    v = F.col(value).cast("double")
    joined = df.join(F.broadcast(bt), df[group].eqNullSafe(bt["__g"])).select(v.alias("__v"), F.explode("__br").alias("b"))
    lo, hi = F.col("b.lo"), F.col("b.hi")
    inside = (lo.isNull() | (F.col("__v") >= lo)) & (hi.isNull() | (F.col("__v") <= hi))
    grid = [i / GRID for i in range(GRID + 1)]
    res = (joined.filter(inside).groupBy(F.col("b.tid").alias("tid"))
           .agg(F.percentile_approx("__v", grid, APPROX_ACCURACY).alias("q")).collect())
    for r in res:
        b = brackets[r["tid"]]
        pos = (b["r"] - b["below"]) / max(b["inside"], 1)
        i = min(int(pos * GRID), GRID)
        new_lo = r["q"][i - 1] if i - 1 >= 0 else None
        new_hi = r["q"][i + 2] if i + 2 <= GRID else None
        b["lo"] = new_lo if new_lo is not None else b["lo"]
        b["hi"] = new_hi if new_hi is not None else b["hi"]


def ranked_values(
    df: DataFrame,
    group: str | None,
    value: str,
    wanted: Mapping[object, Sequence[int]],
    *,
    initial: Mapping[tuple[object, int], tuple[float | None, float | None]] | None = None,
) -> dict[tuple[object, int], float]:
    """Exact values at 0-based ranks of ``value`` (ascending) within each group.

    ``df`` must already exclude nulls and NaN of ``value``. ``wanted`` maps a
    group value to the ranks wanted in it. ``initial`` may give starting
    brackets (lo, hi) per (group, rank); without one the whole range is used.
    """
    if group is None:
        df = df.withColumn("__grp", F.lit(0))
        group = "__grp"
        wanted = {0: list(next(iter(wanted.values())))} if wanted else {}
        initial = {(0, r): b for (_, r), b in (initial or {}).items()}
    brackets = []
    for g, ranks in wanted.items():
        for r in sorted(set(ranks)):
            lo, hi = (initial or {}).get((g, r), (None, None))
            brackets.append({"g": g, "r": r, "lo": lo, "hi": hi, "below": 0, "inside": 0})
    result: dict[tuple[object, int], float] = {}
    open_ids = list(range(len(brackets)))
    while open_ids:
        sub = [brackets[i] for i in open_ids]
        counts = _bracket_counts(df, group, value, sub)
        retry, absent, distinct = [], [], {}
        for i, (below, inside, at_lo, at_hi, distinct[i]) in zip(open_ids, counts):
            b = brackets[i]
            b["below"], b["inside"] = below, inside
            if b["lo"] is None and b["hi"] is None and not 0 <= b["r"] < inside:
                absent.append(i)
            elif b["r"] < below:
                b["lo"] = None
                retry.append(i)
            elif b["r"] >= below + inside:
                b["hi"] = None
                retry.append(i)
            elif b["r"] < below + at_lo:
                result[(b["g"], b["r"])] = b["lo"]
            elif b["r"] >= below + inside - at_hi:
                result[(b["g"], b["r"])] = b["hi"]
            else:  # the value lies strictly between the ends, so each round leaves at least these out
                b["below"], b["inside"] = below + at_lo, inside - at_lo - at_hi
                b["lo"] = b["lo"] if b["lo"] is None else math.nextafter(b["lo"], _INF)
                b["hi"] = b["hi"] if b["hi"] is None else math.nextafter(b["hi"], -_INF)
        open_ids = [i for i in open_ids if i not in absent and (brackets[i]["g"], brackets[i]["r"]) not in result]
        ready = [i for i in open_ids if i not in retry]
        small = [i for i in ready if distinct[i] <= MAX_COLLECT]
        large = [i for i in ready if distinct[i] > MAX_COLLECT]
        if small:
            vals = _inside_values(df, group, value, [brackets[i] for i in small])
            for j, i in enumerate(small):
                b = brackets[i]
                k = b["r"] - b["below"]
                for v, c in vals.get(j, []):
                    if k < c:
                        result[(b["g"], b["r"])] = v
                        break
                    k -= c
        if large:
            _refine(df, group, value, brackets, large)
        open_ids = retry + large
    return result


def exact_quantiles(
    df: DataFrame,
    group: str | None,
    value: str,
    probs: Sequence[float],
) -> dict[object, dict]:
    """Linearly interpolated quantiles at position p*(m-1) of each group's sorted values.

    ``df`` must already exclude null and non-finite values. Returns, per group,
    ``{"count": m, p: quantile, ...}``; groups with no values are absent.
    """
    if group is None:
        df = df.withColumn("__grp", F.lit(0))
        grp = "__grp"
    else:
        grp = group
    delta = 2.0 / APPROX_ACCURACY
    edges = sorted({min(max(p + s * delta, 0.0), 1.0) for p in probs for s in (-1, 1)})
    stats = (df.groupBy(grp).agg(F.count(value).alias("m"),
                                 F.percentile_approx(F.col(value).cast("double"), edges, APPROX_ACCURACY).alias("q"))
             .collect())
    wanted: dict[object, list[int]] = {}
    initial: dict[tuple[object, int], tuple[float | None, float | None]] = {}
    info: dict[object, dict] = {}
    for row in stats:
        g, m, q = row[grp], row["m"], row["q"]
        if m == 0:
            continue
        info[g] = {"count": m}
        edge_val = dict(zip(edges, q))
        for p in probs:
            pos = p * (m - 1)
            for r in {math.floor(pos), math.ceil(pos)}:
                wanted.setdefault(g, []).append(r)
                lo_p, hi_p = p - delta, p + delta
                lo = edge_val[min(max(lo_p, 0.0), 1.0)] if lo_p > 0 else None
                hi = edge_val[min(max(hi_p, 0.0), 1.0)] if hi_p < 1 else None
                old = initial.get((g, r))
                if old is not None:
                    lo = None if (old[0] is None or lo is None) else min(old[0], lo)
                    hi = None if (old[1] is None or hi is None) else max(old[1], hi)
                initial[(g, r)] = (lo, hi)
    vals = ranked_values(df, grp, value, wanted, initial=initial) if wanted else {}
    for g, d in info.items():
        m = d["count"]
        for p in probs:
            pos = p * (m - 1)
            lo_r, hi_r = math.floor(pos), math.ceil(pos)
            a, b = vals[(g, lo_r)], vals[(g, hi_r)]
            d[p] = a + (b - a) * (pos - lo_r) if hi_r != lo_r else a
    if group is None:
        return {None: info[0]} if 0 in info else {}
    return info


def kth_keys(df: DataFrame, group: str | None, order: Sequence[str], wanted: Mapping[object, Sequence[int]], *,
             initial: Mapping[tuple[object, int], tuple[float | None, float | None]] | None = None) -> dict:
    """The full sort key (a tuple of ``order`` values) of the row at each 0-based rank.

    Rows are ordered by ``order`` ascending within ``group``; the last order
    column must make rows unique. Ranks outside the group are skipped. ``initial``
    holds starting brackets for the first order column, as in ``ranked_values``.
    """
    first = order[0]
    if group is None:
        df = df.withColumn("__grp", F.lit(0))
        grp = "__grp"
        wanted = {0: list(next(iter(wanted.values())))} if wanted else {}
    else:
        grp = group
    vals = ranked_values(df, grp, first, wanted, initial=initial)
    spark = df.sparkSession
    result = {}
    targets = [(g, r, v) for (g, r), v in vals.items()]
    if not targets:
        return result
    rows = [(i, g, v) for i, (g, r, v) in enumerate(targets)]
    bt = spark.createDataFrame(rows, f"tid int, __g {df.schema[grp].dataType.simpleString()}, v double")
    fv = F.col(first).cast("double")
    joined = df.join(F.broadcast(bt), df[grp].eqNullSafe(bt["__g"]))
    counts = joined.groupBy("tid").agg(F.count_if(fv < F.col("v")), F.count_if(fv == F.col("v"))).collect()
    below, tie_n = ({r["tid"]: r[i] for r in counts} for i in (1, 2))
    small = [i for i in range(len(targets)) if tie_n.get(i, 0) <= MAX_COLLECT]
    if small:
        got = (joined.filter((fv == F.col("v")) & F.col("tid").isin(small))
               .select("tid", *order).collect())
        by_tid: dict[int, list[tuple]] = {}
        for r in got:
            by_tid.setdefault(r["tid"], []).append(tuple(r[c] for c in order))
        for i in small:
            g, r, _ = targets[i]
            keys = sorted(by_tid.get(i, []))
            result[(None if group is None else g, r)] = keys[r - below.get(i, 0)]
    for i in range(len(targets)):
        if i in small:
            continue
        g, r, v = targets[i]
        tie = df.filter(F.col(grp).eqNullSafe(F.lit(g)) & (fv == F.lit(v)))
        sub = kth_keys(tie, None, list(order[1:]), {0: [r - below.get(i, 0)]})
        key = next(iter(sub.values()))
        exact_first = tie.select(first).limit(1).collect()[0][0]
        result[(None if group is None else g, r)] = (exact_first, *key)
    return result


def key_before(order: Sequence[str], key: tuple) -> Column:
    """True for rows whose ``order`` key sorts strictly before ``key`` (lexicographic)."""
    cond = F.lit(False)
    for i in reversed(range(len(order))):
        c, v = F.col(order[i]), F.lit(key[i])
        cond = (c < v) | ((c == v) & cond) if i < len(order) - 1 else (c < v)
    return cond

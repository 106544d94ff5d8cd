"""Schema and value checks of labelled tables, fused into single aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rarewatch.profiles import Profile


class MissingColumns(ValueError):
    """A declared column is absent; the message names every missing column."""

    def __init__(self, missing: list[str]):
        self.missing = list(missing)
        super().__init__("missing columns: " + ", ".join(self.missing))


def missing_columns(df: DataFrame, columns) -> list[str]:
    """Declared columns absent from ``df``, compared case-sensitively."""
    present = set(df.columns)
    return [c for c in columns if c not in present]


def canonical_projection(df: DataFrame, columns) -> DataFrame:
    """``df`` reduced to ``columns`` in that order; raises MissingColumns naming all absent ones."""
    missing = missing_columns(df, columns)
    if missing:
        raise MissingColumns(missing)
    return df.select(*[F.col(f"`{c}`") for c in columns])


def _uncoercible(c: Column, dtype: T.DataType, target: str) -> Column:
    """Non-null values that cannot be read as ``target`` (double, or int meaning a whole number)."""
    if isinstance(dtype, T.StringType):
        d = F.trim(c).try_cast("double")
    elif isinstance(dtype, T.NumericType):
        d = c.cast("double")
    else:
        d = c.cast("string").try_cast("double")
    bad = d.isNull()
    if target == "int":
        bad = bad | F.isnan(d) | (F.abs(d) == F.lit(float("inf"))) | (d != F.floor(d))
    return F.count_if(c.isNotNull() & bad)


def schema_check(df: DataFrame, profile: Profile) -> DataFrame:
    """One row per declared or extra column: status ok, missing or extra, and uncoercible values."""
    declared = [(c, "double") for c in profile.features] + [(profile.label, "int")]
    names = {c for c, _ in declared}
    present = [c for c, _ in declared if c in df.columns]
    aggs = [_uncoercible(F.col(f"`{c}`"), df.schema[c].dataType, t).alias(c) for c, t in declared if c in present]
    counts = df.agg(*aggs) if aggs else None
    rows = []
    spark = df.sparkSession
    for c, _ in declared:
        if c in present:
            rows.append(F.struct(F.lit(c).alias("column"), F.lit("ok").alias("status"),
                                 F.col(f"`{c}`").cast("bigint").alias("n_uncoercible")))
        else:
            rows.append(F.struct(F.lit(c).alias("column"), F.lit("missing").alias("status"),
                                 F.lit(None).cast("bigint").alias("n_uncoercible")))
    for c in df.columns:
        if c not in names and c != profile.key:
            rows.append(F.struct(F.lit(c).alias("column"), F.lit("extra").alias("status"),
                                 F.lit(None).cast("bigint").alias("n_uncoercible")))
    base = counts if counts is not None else spark.range(1)
    return base.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def check_specs(profile: Profile, columns) -> list[tuple[str, str, Column]]:
    """(column, check, failing-row predicate) for every check that applies to the present columns."""
    specs = []
    for c in [*profile.features, profile.label]:
        if c in columns:
            specs.append((c, "not_null", F.col(f"`{c}`").isNull()))
    for c in profile.features:
        if c in columns:
            x = F.col(f"`{c}`")
            specs.append((c, "finite", x.isNotNull() & (F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))))
    for c in profile.non_negative:
        if c in columns:
            x = F.col(f"`{c}`")
            specs.append((c, "non_negative", x.isNotNull() & ~F.isnan(x) & (x < 0)))
    if profile.label in columns:
        y = F.col(f"`{profile.label}`")
        specs.append((profile.label, "in_set", y.isNotNull() & ~y.cast("double").isin(0.0, 1.0)))
    return specs


def value_checks(df: DataFrame, profile: Profile) -> DataFrame:
    """Failing-row counts per (column, check), zero counts included, from one aggregate."""
    specs = check_specs(profile, df.columns)
    agg = df.agg(*[F.count_if(p).alias(f"c{i}") for i, (_, _, p) in enumerate(specs)])
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.lit(k).alias("check"),
                               F.col(f"c{i}").cast("bigint").alias("n_failed"))
                      for i, (c, k, _) in enumerate(specs)])
    return agg.select(F.explode(cells).alias("r")).select("r.*")


def validation_report(df: DataFrame, profile: Profile) -> DataFrame:
    """One report row: passed, n_rows, n_positives, positive_rate and the sorted names of failing checks."""
    specs = check_specs(profile, df.columns)
    missing = missing_columns(df, [*profile.features, profile.label])
    label = F.col(f"`{profile.label}`") if profile.label in df.columns else F.lit(None)
    agg = df.agg(F.count("*").alias("n_rows"), F.count_if(label == 1).alias("n_positives"),
                 *[F.count_if(p).alias(f"c{i}") for i, (_, _, p) in enumerate(specs)])
    rate = F.coalesce(F.try_divide(F.col("n_positives").cast("double"), F.col("n_rows").cast("double")), F.lit(0.0))
    lo, hi = profile.rate_bounds
    names = [F.when(F.col(f"c{i}") > 0, F.lit(f"{c}:{k}")) for i, (c, k, _) in enumerate(specs)]
    names += [F.lit(f"{c}:missing") for c in missing]
    names.append(F.when(~((rate > lo) & (rate < hi)), F.lit("positive_rate")))
    errors = F.array_sort(F.array_distinct(F.array_compact(F.array(*names))))
    out = agg.select(F.col("n_rows").cast("bigint").alias("n_rows"),
                     F.col("n_positives").cast("bigint").alias("n_positives"),
                     rate.alias("positive_rate"), errors.alias("errors"))
    return out.select((F.size("errors") == 0).alias("passed"), "n_rows", "n_positives", "positive_rate", "errors")


def valid_rows(profile: Profile) -> Column:
    """Row predicate: every feature non-null and finite, declared ones non-negative, label 0 or 1."""
    cond = F.col(f"`{profile.label}`").isNotNull() & F.col(f"`{profile.label}`").cast("double").isin(0.0, 1.0)
    for c in profile.features:
        x = F.col(f"`{c}`")
        cond = cond & x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    for c in profile.non_negative:
        cond = cond & (F.col(f"`{c}`") >= 0)
    return cond

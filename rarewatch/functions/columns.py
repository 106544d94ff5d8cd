"""Column expressions shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A decimal number as text: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: str | Column) -> Column:
    """True for a number that is neither NaN nor infinite; null for null."""
    c = col_(c)
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def finite_value(c: str | Column) -> Column:
    """The value when it is a finite number, else null."""
    c = col_(c)
    return F.when(c.isNotNull() & is_finite(c), c)


def at_or_above(score: str | Column, threshold: str | Column) -> Column:
    """Decision ``score >= threshold`` that is false for a NaN score."""
    s = col_(score)
    return F.coalesce(~F.isnan(s) & (s >= col_(threshold)), F.lit(False))


def ratio(num: Column, den: Column) -> Column:
    """num / den, null when den is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def ratio0(num: Column, den: Column) -> Column:
    """num / den, 0 when den is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def threshold_or_default(c: str | Column, default: float = 0.5) -> Column:
    """A stored decision threshold, with ``default`` for null or NaN."""
    c = col_(c)
    return F.when(c.isNull() | F.isnan(c), F.lit(default)).otherwise(c).cast("double")


def text_to_double(c: str | Column) -> Column:
    """Text without white space around it, read as a decimal number, null when it is not one."""
    c = col_(c)
    t = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double")).when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def join_on(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null keys match each other; keys appear once."""
    keys = list(keys)
    if not keys:
        raise ValueError("join_on needs at least one key")
    renamed = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys]
    out = left.join(renamed, cond, how)
    if how in ("right", "full", "full_outer", "outer", "right_outer"):
        out = out.withColumns({k: F.coalesce(left[k], renamed[f"__r_{k}"]) for k in keys})
    return out.drop(*[f"__r_{k}" for k in keys])

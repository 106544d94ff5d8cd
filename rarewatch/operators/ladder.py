"""The score ladder: per distinct score, the class counts at and above it.

Every curve, ranking metric and threshold search works from one table with a
row per (group, distinct score): ``pos`` and ``neg`` rows at that score, and the
running sums ``tp`` and ``fp`` of rows at or above it, plus the class totals
``P`` and ``N``. Rows are first counted per distinct score, so the ordered part
works on distinct scores only and is bucketed so that no group sits in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarewatch.functions.columns import join_on
from rarewatch.operators.ordered import running_totals

ALL = "__all"


def with_group(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Keys to group by; an empty key list becomes one constant group."""
    keys = list(keys)
    if keys:
        return df, keys
    return df.withColumn(ALL, F.lit(0)), [ALL]


def score_steps(scored: DataFrame, keys: Sequence[str], score: str = "score", label: str = "label") -> DataFrame:
    """Rows per (keys, distinct score): ``pos`` label-1 rows, ``neg`` label-0 rows."""
    return scored.groupBy(*keys, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) == 0).alias("neg"),
    )


def class_totals(steps: DataFrame, keys: Sequence[str]) -> DataFrame:
    return steps.groupBy(*keys).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))


def ladder(
    scored: DataFrame,
    keys: Sequence[str],
    score: str = "score",
    label: str = "label",
    *,
    with_next: bool = False,
    rows_per_bucket: int | None = None,
) -> DataFrame:
    """The score ladder of ``scored`` grouped by ``keys`` (which must be non-empty).

    Columns: keys, score, pos, neg, tp, fp, P, N and, with ``with_next``, the
    next lower score's ``next_pos`` and ``next_neg``.
    """
    steps = score_steps(scored, keys, score, label)
    out = running_totals(
        steps, keys, score, {"tp": "pos", "fp": "neg"}, descending=True,
        carry_next=("pos", "neg") if with_next else (), rows_per_bucket=rows_per_bucket,
    )
    return join_on(out, class_totals(steps, keys), keys)

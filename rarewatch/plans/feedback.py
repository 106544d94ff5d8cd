"""True precision and recall of live predictions, as labels for them arrive weeks later.

Labels are kept in a store of their own. A report joins the stored predictions to the labels known on
its date, so later labels change later reports without anything being scored again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarewatch.functions.columns import at_or_above, join_on, ratio0, threshold_or_default
from rarewatch.sources.tables import load_written

WEEK = 7 * 86_400_000_000
#: Monday 1970-01-05, from which weeks are counted.
FIRST_MONDAY = 4 * 86_400_000_000


def week_start(ts: str):
    """Monday 00:00 UTC of the week of a timestamp, whatever the session's time zone."""
    weeks = F.floor((F.unix_micros(ts) - F.lit(FIRST_MONDAY)) / F.lit(WEEK))
    return F.timestamp_micros(weeks * F.lit(WEEK) + F.lit(FIRST_MONDAY))


def store_labels(labels: DataFrame, store: str, delivery: str) -> None:
    """Keep one delivery of labels (keys, ``label``, ``arrived_at``); the same delivery again replaces itself."""
    labels.write.mode("overwrite").parquet(f"{store}/delivery={delivery}")


def known_labels(spark: SparkSession, store: str, keys: Sequence[str], as_of: dt.datetime) -> DataFrame | None:
    """One label per key: the latest that had arrived by ``as_of`` (the higher one of two at the same instant).

    None while the store has no delivery.
    """
    stored = load_written(spark, store)
    if stored is None:
        return None
    return stored.where(F.col("arrived_at") <= F.lit(as_of)).groupBy(*keys).agg(
        F.max_by("label", F.struct("arrived_at", "label")).alias("label"))


def weekly_quality(predictions: DataFrame, labels: DataFrame | None, thresholds: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per run and week of prediction: how many predictions have a label, and precision and recall over those.

    ``predictions`` holds run_id, the label's ``keys``, score and predicted_at; copies equal in all of them count
    once. ``thresholds`` holds one threshold per run_id; 0.5 stands in for a missing one.
    """
    p = predictions.select(*dict.fromkeys(["run_id", *keys, "score", "predicted_at"])).distinct()
    if labels is None:
        judged = p.withColumn("label", F.lit(None).cast("int"))
    else:
        judged = join_on(p, labels.select(*keys, "label"), keys, "left")
    limits = thresholds.select("run_id", "threshold")
    judged = join_on(judged, limits, ["run_id"], "left")
    flag = at_or_above("score", threshold_or_default("threshold"))
    positive, negative = F.col("label") == 1, F.col("label") == 0
    counts = judged.groupBy("run_id", week_start("predicted_at").alias("week_start")).agg(
        F.count("*").alias("n_predictions"), F.count("label").alias("n_labelled"),
        F.count_if(flag & positive).alias("tp"), F.count_if(flag & negative).alias("fp"),
        F.count_if(~flag & positive).alias("fn"), F.count_if(~flag & negative).alias("tn"))
    return counts.withColumns({"precision": ratio0(F.col("tp"), F.col("tp") + F.col("fp")),
                               "recall": ratio0(F.col("tp"), F.col("tp") + F.col("fn")),
                               "complete": F.col("n_labelled") == F.col("n_predictions")})


def report_quality(predictions: DataFrame, store: str, thresholds: DataFrame, keys: Sequence[str], as_of: dt.datetime,
                   reports: str) -> DataFrame:
    """Write the weekly report as known at ``as_of`` to a folder of its own below ``reports``, and read it back."""
    spark = predictions.sparkSession
    path = f"{reports}/as_of={as_of:%Y%m%dT%H%M%S}"
    weekly_quality(predictions, known_labels(spark, store, keys, as_of), thresholds, keys).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)

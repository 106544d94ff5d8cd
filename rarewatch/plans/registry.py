"""Jobs over the model registry tables: the prediction store and the current-metrics table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rarewatch.session import new_folder
from rarewatch.sources import store
from rarewatch.sources.tables import load

SCORED_COLUMNS = ("run_id", "dataset", "split", "row_id", "label", "score")
METRIC_KEYS = ("run_id", "split", "metric")


def prediction_store_roundtrip(spark: SparkSession, tables: str, *, path: str | None = None) -> DataFrame:
    """Write the stored scores partitioned by dataset and read the whole store back."""
    scored = load(spark, tables, "scored_rows").select(*SCORED_COLUMNS)
    out = path or new_folder(spark, "prediction-store")
    store.write_partitioned(scored, out, "dataset")
    return store.read_partitioned(spark, out, SCORED_COLUMNS, scored.schema)


def merge_run_metrics(increment: DataFrame, runs: DataFrame, path: str) -> DataFrame:
    """Merge logged metrics into the current-metrics table at ``path`` and attach model name and version."""
    inc = increment.select(*METRIC_KEYS, "value", "logged_at")
    current = store.merge_latest(inc, path, METRIC_KEYS, "logged_at")
    info = runs.select("run_id", "model_name", "version")
    return current.join(info, "run_id", "left").select(*METRIC_KEYS, "value", "logged_at", "model_name", "version")


def upsert_run_metrics(spark: SparkSession, tables: str, *, path: str | None = None) -> DataFrame:
    """Current metrics per (run, split, metric), the latest log winning, merged into a persistent table."""
    out = path or new_folder(spark, "current-metrics")
    logged = load(spark, tables, "run_metrics")
    runs = load(spark, tables, "model_runs")
    return merge_run_metrics(logged, runs, out)

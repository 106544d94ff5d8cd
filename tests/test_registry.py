"""The prediction store round trip and the current-metrics merge, including re-runs and increments."""


from pyspark.sql import functions as F

from rarewatch.plans import evaluation_sql, registry
from rarewatch.session import new_folder
from rarewatch.sources.tables import load
from tests.oracle import assert_same


def test_store_round_trip_and_rerun_replaces(spark, tables):
    path = new_folder(spark, "store-test")
    first = registry.prediction_store_roundtrip(spark, tables, path=path)
    again = registry.prediction_store_roundtrip(spark, tables, path=path)
    assert_same(again, evaluation_sql.PREDICTION_STORE_ROUNDTRIP_SQL, tables)
    assert first.schema == again.schema


def test_merge_is_idempotent_and_order_free(spark, tables):
    logged = load(spark, tables, "run_metrics")
    runs = load(spark, tables, "model_runs")
    h = F.abs(F.hash("run_id", "metric", "logged_at")) % 3
    parts = [logged.filter(h == i) for i in range(3)]
    a = new_folder(spark, "merge-a")
    for p in parts:
        registry.merge_run_metrics(p, runs, a)
    out_a = registry.merge_run_metrics(parts[0], runs, a)
    b = new_folder(spark, "merge-b")
    for p in reversed(parts):
        out_b = registry.merge_run_metrics(p, runs, b)
    assert_same(out_a, evaluation_sql.UPSERT_RUN_METRICS_SQL, tables)
    assert_same(out_b, evaluation_sql.UPSERT_RUN_METRICS_SQL, tables)

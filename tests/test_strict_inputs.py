"""Inputs that look right at a glance: text that isn't quite JSON, white space, ids with leading zeros."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from rarewatch.functions.columns import text_to_double
from rarewatch.operators.calibration import isotonic_apply
from rarewatch.operators.validate import MissingColumns
from rarewatch.plans import training
from rarewatch.sources.requests import parse_records
from rarewatch.sources.store import read_partitioned, write_partitioned

# Payloads made up for the test.
PAYLOADS = [
    ('{"Time": 1, "Amount": 2.5}', ["ok"]),
    (' {"Time": NaN, "Amount": 2.5} \n', ["ok"]),
    ('{"transactions": [{"Time": 1}, {"Time": 2}]}', ["ok", "ok"]),
    ('{"transactions": []}', ["empty"]),
    ("{'Time': 1}", ["malformed"]),
    ('{"Time": 1} trailing', ["malformed"]),
    ('{"Time": 1}{"Time": 2}', ["malformed"]),
    ('{"Time": 1}, {"Time": 2}', ["malformed"]),
    ('{"Time": 1', ["malformed"]),
    ("", ["malformed"]),
    (None, ["malformed"]),
]


def test_only_json_records_are_read(spark):
    now = datetime(2026, 3, 2)
    rows = [(str(i), "10.0.0.1", "/predict", now, now, p) for i, (p, _) in enumerate(PAYLOADS)]
    df = spark.createDataFrame(rows, "request_id string, client_host string, endpoint string, sent_at timestamp, "
                                     "received_at timestamp, payload string")
    found = {}
    for r in parse_records(df).select("request_id", "status").collect():
        found.setdefault(int(r.request_id), []).append(r.status)
    assert found == {i: s for i, (_, s) in enumerate(PAYLOADS)}


def test_all_white_space_around_numbers_is_ignored(spark):
    df = spark.createDataFrame([("\t 1\n",), (" 2.5",), ("3 4",), ("",), (None,)], "x string")
    assert [r[0] for r in df.select(text_to_double("x")).collect()] == [1.0, 2.5, None, None, None]


def test_groups_without_knots_stay_uncalibrated(spark):
    rows = spark.createDataFrame([("a", 0.5), ("b", 0.5)], "run_id string, score double")
    knots = spark.createDataFrame([("a", 0.0, -0.5), ("a", 1.0, 2.0)], "run_id string, score double, fitted double")
    found = {r.run_id: r.calibrated for r in isotonic_apply(rows, knots, ["run_id"]).collect()}
    assert found == {"a": pytest.approx(0.75), "b": None}


def test_partition_names_keep_leading_zeros(spark, tmp_path):
    df = spark.createDataFrame([(1, "007"), (2, "7"), (3, "card")], "id long, dataset string")
    write_partitioned(df, str(tmp_path / "store"), "dataset")
    back = read_partitioned(spark, str(tmp_path / "store"), df.columns, df.schema).orderBy(F.col("id"))
    assert [tuple(r) for r in back.collect()] == [(1, "007"), (2, "7"), (3, "card")]


def test_scoring_names_every_missing_column(spark, data_root, tmp_path):
    cards = spark.read.parquet(f"{data_root}/sf0.01/card_txn.parquet")
    cards.drop("V3", "V14").write.parquet(f"{tmp_path}/card_txn.parquet")
    with pytest.raises(MissingColumns, match="V3.*V14"):
        training._valid_card(spark, str(tmp_path))
    assert training._valid_card(spark, f"{data_root}/sf0.01").count() > 0

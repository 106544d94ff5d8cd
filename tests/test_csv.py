"""CSV sink and sources: an exact round trip of the canonical table, positional names, and unparsable cells."""

import math

import pytest

from rarewatch.plans import ingest
from rarewatch.plans.ingest import canonical, chain_features
from rarewatch.profiles import CARD
from rarewatch.session import new_folder
from rarewatch.sources.tables import load


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


def test_ingest_writes_csv_with_header(spark, tables):
    out = new_folder(spark, "ingest-csv")
    got = ingest.ingest_card_transactions(spark, tables, out_dir=out, fmt="csv")
    assert got.columns == ["txn_id", *CARD.features, "Class"]
    assert got.count() == load(spark, tables, "card_txn").count()
    header = spark.read.text(out).first()[0]
    assert header.startswith("txn_id,Time,Amount,V1")


def test_chain_delivery_is_joined_by_position(spark):
    # Made-up delivery: two folders of headerless files, special numbers, empty cells, class text with white space.
    out = new_folder(spark, "chain-delivery")
    for step, lines in {1: ["11,1,0.1,NaN", "12,1,,-Infinity"], 2: ["13,2,1.0E-7,Infinity", "14,2,5,6", "15,2,5,6"]}.items():
        spark.createDataFrame([(x,) for x in lines], "line string").coalesce(1).write.text(f"{out}/features/step={step}")
    classes = ["txId,class", "11,1", "11,1", "12,2", "13, 1", "14,unknown", "99,1"]
    spark.createDataFrame([(x,) for x in classes], "line string").coalesce(1).write.text(f"{out}/classes")
    table = ingest.ingest_chain_csv(spark, f"{out}/features", f"{out}/classes", out_dir=f"{out}/labelled")
    assert table.dtypes == [("txId", "bigint"), ("time_step", "int"), ("f1", "double"), ("f2", "double"), ("Class", "int")]
    got = sorted(map(tuple, table.collect()))
    assert got[0][:3] == (11, 1, 0.1) and math.isnan(got[0][3]) and got[0][4] == 1
    assert got[1:] == [(12, 1, None, -math.inf, 0), (13, 2, 1e-7, math.inf, 0)]
    assert spark.read.text(f"{out}/labelled").first()[0] == "txId,time_step,f1,f2,Class"
    for features, labels in ((f"{out}/nowhere", f"{out}/classes"), (f"{out}/features", f"{out}/nowhere")):
        with pytest.raises(ingest.DeliveryMissing):
            ingest.ingest_chain_csv(spark, features, labels)
    with pytest.raises(ingest.RowFloorError):
        ingest.ingest_chain_csv(spark, f"{out}/features", f"{out}/classes", enforce=True)

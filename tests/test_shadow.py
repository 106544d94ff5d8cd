"""Shadow scoring of the request log, in files out of order and across restarts, against a batch recount."""

import pytest
from pyspark.sql import functions as F

from rarewatch.operators import model
from rarewatch.plans import releases, traffic
from rarewatch.session import new_folder
from rarewatch.sources.tables import load
from rarewatch.streaming import shadow

FEW = model.TreeSettings(n_trees=3, depth=3)


def test_stream_equals_batch_across_restarts(spark, data_root):
    tables = f"{data_root}/sf0.01"
    folder = releases.fit_card_pair(spark, tables, FEW)
    pair = {n: model.ScoringPipeline.load(spark, f"{folder}/{n}") for n in ("champion", "challenger")}
    log = load(spark, tables, "score_requests")
    incoming, out = new_folder(spark, "shadow-in"), new_folder(spark, "shadow-out")
    # The later half comes first, then the earlier one with some requests that were delivered already.
    half = F.col("received_at") >= F.lit("2026-03-16").cast("timestamp")
    for name, part in {"b": log.where(half), "a": log.where(~half | (F.crc32("request_id") % 5 == 0))}.items():
        part.coalesce(1).write.parquet(f"{incoming}/{name}.parquet")
        shadow.run_shadow_stream(spark, incoming, pair["champion"], pair["challenger"], out)
    shadow.run_shadow_stream(spark, incoming, pair["champion"], pair["challenger"], out)  # nothing new
    got = {r.day.strftime("%Y-%m-%d"): r for r in shadow.daily_differences(shadow.read_decisions(spark, out)).collect()}

    valid = traffic.validated(spark, tables).where("valid")
    first = log.groupBy("request_id").agg(F.min("received_at").alias("received_at"))
    rows = model.side_by_side(valid.join(first, ["request_id", "received_at"]), pair, ["received_at"]).select(
        F.date_format("received_at", "yyyy-MM-dd").alias("day"), *pair).toPandas()
    assert set(got) == set(rows.day)
    for day, own in rows.groupby("day"):
        a, b = (own[n] >= pair[n].threshold for n in ("champion", "challenger"))
        r = got[day]
        assert (r.n_records, r.champion_flagged, r.challenger_flagged, r.both_flagged) == (len(own), a.sum(), b.sum(), (a & b).sum())
        assert r.disagreement == pytest.approx((a != b).mean())
        assert r.mean_score_change == pytest.approx((own.challenger - own.champion).mean(), abs=1e-12)
    bad = spark.read.parquet(f"{out}/quarantine")
    assert bad.count() > 0 and bad.where(F.size("errors") == 0).count() == 0

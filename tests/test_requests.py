"""Request parsing, record validation and rate limiting against plain-Python references."""

import datetime as dt
import json
import math
import os
import re
import shutil
import time

import pandas as pd
import pytest
from pyspark.sql import functions as F

from rarewatch.operators import ratelimit
from rarewatch.profiles import CARD
from rarewatch.session import new_folder
from rarewatch.sources import requests as rq
from rarewatch.sources.tables import load
from rarewatch.streaming import ratelimit as stream_rl

DECIMAL = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
FIELDS = CARD.features


def field_value(v):
    if v is None or isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and DECIMAL.match(v.strip()):
        return float(v.strip())
    return None


def expected_records(pdf):
    out = []
    for r in pdf.drop_duplicates(["request_id", "received_at"]).itertuples():
        ctx = (r.request_id, r.received_at)
        try:
            doc = json.loads(r.payload)
        except ValueError:
            doc = None
        if not isinstance(doc, dict):
            out.append((*ctx, None, "malformed", *[None] * len(FIELDS), None))
            continue
        txs = doc.get("transactions")
        if isinstance(txs, list):
            if not txs:
                out.append((*ctx, None, "empty", *[None] * len(FIELDS), 0))
            for i, rec in enumerate(txs):
                rec = rec if isinstance(rec, dict) else {}
                out.append((*ctx, i, "ok", *[field_value(rec.get(f)) for f in FIELDS], len(txs)))
        else:
            out.append((*ctx, 0, "ok", *[field_value(doc.get(f)) for f in FIELDS], 1))
    return out


def norm(rows):
    def v(x):
        if isinstance(x, float) and math.isnan(x):
            return "nan"
        if isinstance(x, pd.Timestamp):
            return x.to_pydatetime().replace(tzinfo=None)
        return x
    return sorted((tuple(v(x) for x in r) for r in rows), key=repr)


def test_parse_matches_python_json(spark, tables):
    log = load(spark, tables, "score_requests")
    pdf = log.toPandas()
    got = rq.parse_records(log).select("request_id", "received_at", "record_index", "status", *FIELDS, "batch_size")
    assert norm(map(tuple, got.collect())) == norm(expected_records(pdf))


def expected_errors(rec):
    status, vals, size = rec[3], rec[4:-1], rec[-1]
    if status == "malformed":
        return ["malformed"]
    if status == "empty":
        return ["empty_batch"]
    codes = set()
    if size > rq.MAX_BATCH:
        codes.add("batch_too_large")
    for f, x in zip(FIELDS, vals):
        if x is None:
            codes.add(f"missing:{f}")
        elif math.isnan(x) or math.isinf(x):
            codes.add(f"non_finite:{f}")
        if f in CARD.non_negative and x is not None and not math.isnan(x) and x < 0:
            codes.add(f"negative:{f}")
    return sorted(codes)


def test_validation_codes(spark, tables):
    log = load(spark, tables, "score_requests")
    exp = [(r[0], r[1], r[2], expected_errors(r)) for r in expected_records(log.toPandas())]
    got = rq.validate_records(rq.parse_records(log)).select("request_id", "received_at", "record_index", "errors")
    assert norm((a, b, c, tuple(d)) for a, b, c, d in map(tuple, got.collect())) == \
        norm((a, b, c, tuple(d)) for a, b, c, d in exp)
    n_valid = rq.valid_records(log).count()
    assert n_valid == sum(1 for e in exp if not e[3])


def brute_force_limit(events, limit, horizon_us):
    out = {}
    for key, g in events.groupby("client_key"):
        g = g.sort_values(["__us", "request_id"]).rename(columns={"__us": "us"})
        admitted = []
        for r in g.itertuples():
            live = [t for t in admitted if t > r.us - horizon_us]
            ok = limit <= 0 or len(live) < limit
            if ok:
                admitted.append(r.us)
            out[(r.request_id, r.us)] = ok
    return out


@pytest.mark.parametrize("limit", [0, 1, 3])
def test_rate_limit_matches_sequential_reference(spark, limit):
    # Made-up events: one busy client, a null host, ties in arrival time and a gap of exactly the horizon.
    base = dt.datetime(2026, 3, 2)
    rows = []
    for i in range(60):
        rows.append((f"r{i:03d}", base + dt.timedelta(seconds=(i // 3) * 7), "10.0.0.1"))
    rows += [("n1", base, None), ("n2", base + dt.timedelta(seconds=60), None), ("n3", base + dt.timedelta(seconds=60), None)]
    df = spark.createDataFrame(rows, "request_id string, received_at timestamp, client_host string")
    ev = ratelimit.request_events(df)
    got = ratelimit.rate_limit(ev, limit=limit, rows_per_bucket=5).withColumn("__us", F.unix_micros("received_at"))
    want = brute_force_limit(ev.withColumn("__us", F.unix_micros("received_at")).toPandas(), limit, 60_000_000)
    assert {(r["request_id"], r["__us"]): r["admitted"] for r in got.collect()} == want
    if limit:
        assert not all(want.values())


def test_rate_limit_stream_equals_batch_across_restarts(spark, tables):
    log = load(spark, tables, "score_requests").select("request_id", "client_host", "endpoint", "sent_at",
                                                       "received_at", "payload")
    src = new_folder(spark, "rl-source")
    os.makedirs(src)
    pdf = log.toPandas().sort_values("received_at", kind="mergesort")
    chunks = [pdf.iloc[k * len(pdf) // 4:(k + 1) * len(pdf) // 4] for k in range(4)]
    out = new_folder(spark, "rl-out")
    # Files arrive one by one in arrival order; each run restarts from the checkpoint.
    for k, chunk in enumerate(chunks):
        stage = new_folder(spark, "rl-chunk")
        spark.createDataFrame(chunk, log.schema).coalesce(1).write.parquet(stage)
        part = next(f for f in os.listdir(stage) if f.endswith(".parquet"))
        shutil.copy(os.path.join(stage, part), f"{src}/log-{k}.parquet")
        stream_rl.run_rate_limit_stream(spark, src, out, pattern="log-*.parquet", limit=2)
    got = stream_rl.read_decisions(spark, out)
    batch = ratelimit.rate_limit(ratelimit.request_events(log), limit=2)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, batch.collect()))


def test_quarantine_summary_matches_reference(spark, tables):
    from rarewatch.plans import traffic

    log = load(spark, tables, "score_requests")
    counts, requests = {}, {}
    for r in expected_records(log.toPandas()):
        errors = expected_errors(r)
        day = r[1].tz_convert("UTC").date() if getattr(r[1], "tzinfo", None) else r[1].date()
        for e in errors:
            counts[(day, e)] = counts.get((day, e), 0) + 1
            requests.setdefault((day, e), set()).add(r[0])
    got = {(x["day"], x["error"]): (x["records"], x["requests"]) for x in traffic.quarantine_summary(spark, tables).collect()}
    assert got == {k: (counts[k], len(requests[k])) for k in counts}


def test_cost_of_a_large_batch_grows_with_its_size(spark):
    # Made-up payloads: a full batch of a thousand records, some of them bad.
    record = {f: 1.5 for f in FIELDS}
    batch = json.dumps({"transactions": [record | {"V3": None if i % 10 == 0 else i} for i in range(1000)]})
    log = spark.createDataFrame([(f"b{i}", "h", "/predict/batch", None, dt.datetime(2026, 3, 2), batch) for i in range(20)],
                                rq.REQUEST_SCHEMA)
    start = time.monotonic()
    bad = rq.validate_records(rq.parse_records(log)).where("not valid").groupBy("errors").count().collect()
    assert [tuple(r) for r in bad] == [(["missing:V3"], 2000)]
    assert time.monotonic() - start < 60

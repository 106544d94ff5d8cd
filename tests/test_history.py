"""Client history against a plain recount, on the request log and on made-up events with ties and gaps."""

import datetime as dt
import math

from rarewatch.operators import history
from rarewatch.plans import traffic

HOUR, DAY = dt.timedelta(hours=1), dt.timedelta(days=1)


def recount(rows):
    """(host, time, amount) rows -> the three features of each."""
    by_host = {}
    for host, at, amount in rows:
        if host is not None and at is not None:
            by_host.setdefault(host, []).append((at, amount))
    out = []
    for host, at, amount in rows:
        if host is None or at is None:
            out.append((None, None, None))
            continue
        day = [a for t, a in by_host[host] if at - DAY <= t < at]
        mean = math.fsum(day) / len(day) if day else None
        out.append((sum(at - HOUR <= t < at for t, _ in by_host[host]), mean, amount / mean if mean else None))
    return out


def same(got, want):
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all((a is None) == (b is None) and (a is None or math.isclose(a, b, rel_tol=1e-9)) for a, b in zip(g, w)), (g, w)


def test_windows_include_their_start_and_not_the_instant(spark):
    # Made-up events: ties, exact distances of an hour and a day, zero amounts, midnight, years before 1970.
    t = dt.datetime(2026, 3, 2, 0, 0, 0)
    events = [("a", t, 5.0), ("a", t, 7.0), ("a", t + HOUR, 1.1), ("a", t + HOUR + dt.timedelta(microseconds=1), 2.0),
              ("a", t + DAY, 4.0), ("a", t + DAY + HOUR, 0.0), ("b", t + HOUR, 0.0), ("b", t + 2 * HOUR, 3.0), ("b ", t + 2 * HOUR, 3.0),
              (None, t, 9.0), ("a", None, 9.0), ("c", dt.datetime(1969, 12, 31, 23, 30), 2.5), ("c", dt.datetime(1970, 1, 1, 0, 15), 5.0)]
    df = spark.createDataFrame([(i, *e) for i, e in enumerate(events)], "id int, host string, at timestamp, amount double")
    got = history.with_history(df, "host", "at", "amount").orderBy("id").collect()
    same([(r.txns_1h, r.mean_24h, r.ratio) for r in got], recount(events))
    assert history.with_history(df.limit(0), "host", "at", "amount").count() == 0


def test_request_log_history(spark, tables):
    got = traffic.client_velocity_features(spark, tables).collect()
    first = {}
    for r in traffic.validated(spark, tables).where("valid").select(
            "request_id", "received_at", "record_index", "client_host", "sent_at", "Amount").collect():
        key = (r.request_id, r.record_index)
        if key not in first or r.received_at < first[key].received_at:
            first[key] = r
    assert len(got) == len(first) == len({(r.request_id, r.record_index) for r in got})
    rows = [first[r.request_id, r.record_index] for r in got]
    assert [(r.client_host, r.sent_at, r.Amount) for r in rows] == [(r.client_host, r.sent_at, r.Amount) for r in got]
    same([(r.txns_1h, r.mean_amount_24h, r.amount_ratio) for r in got],
         recount([(r.client_host, r.sent_at, r.Amount) for r in rows]))

"""Keyed sliding-window admission: admit an event while fewer than ``limit`` admitted events of its key
arrived within the horizon before it; rejected events never count.

Decisions within a key are sequential, but a key's timeline splits into
independent segments wherever two consecutive events are at least one horizon
apart: no admitted event before such a gap can count after it. Segments are
found with bucketed running sums (no key is sent whole to one task); each
segment is then replayed in order by an Arrow-batched function that keeps at
most ``limit`` timestamps of state, so a busy key's segments spread over tasks.
"""

from __future__ import annotations

from collections import deque

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rarewatch.operators.ordered import running_totals
from rarewatch.session import ship_package

UNKNOWN = "unknown"

OUT_SCHEMA = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("client_key", T.StringType()),
    T.StructField("admitted", T.BooleanType()),
])


def request_events(log: DataFrame) -> DataFrame:
    """One event per delivery (request_id, received_at), keyed by client host ("unknown" when null)."""
    return (log.select("request_id", "received_at", F.coalesce(F.col("client_host"), F.lit(UNKNOWN)).alias("client_key"))
            .dropDuplicates(["request_id", "received_at"]))


class Limiter:
    """Admission state of one key: the admitted timestamps (microseconds) still inside the horizon."""

    def __init__(self, limit: int, horizon_us: int, admitted=()):
        self.limit = limit
        self.horizon_us = horizon_us
        self.admitted = deque(admitted)

    def offer(self, t_us: int) -> bool:
        if self.limit <= 0:
            return True
        while self.admitted and self.admitted[0] <= t_us - self.horizon_us:
            self.admitted.popleft()
        if len(self.admitted) < self.limit:
            self.admitted.append(t_us)
            return True
        return False


def _replay(limit: int, horizon_us: int):
    def run(batches):
        current = None
        limiter = None
        for pdf in batches:
            if pdf.empty:
                continue
            keys = list(zip(pdf["client_key"], pdf["__seg"]))
            ts = pdf["__us"].tolist()
            out = []
            for k, t in zip(keys, ts):
                if k != current:
                    current, limiter = k, Limiter(limit, horizon_us)
                out.append(limiter.offer(int(t)))
            yield pd.DataFrame({"request_id": pdf["request_id"], "received_at": pdf["received_at"],
                                "client_key": pdf["client_key"], "admitted": out})
    return run


def rate_limit(events: DataFrame, *, limit: int = 30, horizon_seconds: int = 60, partitions: int | None = None,
               rows_per_bucket: int | None = None) -> DataFrame:
    """Admission decision per event (request_id, received_at, client_key) in (received_at, request_id) order."""
    ship_package(events.sparkSession)
    horizon_us = int(horizon_seconds) * 1_000_000
    ev = events.withColumn("__us", F.unix_micros("received_at")).withColumn("__one", F.lit(1))
    order = ["__us", "request_id"]
    prev = running_totals(ev, ["client_key"], order, {"__n": "__one"}, descending=True, carry_next=["__us"],
                          rows_per_bucket=rows_per_bucket)
    starts = prev.withColumn("__start", F.when(F.col("next___us").isNull()
                                               | (F.col("__us") - F.col("next___us") >= F.lit(horizon_us)), 1).otherwise(0))
    seg = running_totals(starts.drop("__n", "next___us"), ["client_key"], order, {"__seg": "__start"},
                         rows_per_bucket=rows_per_bucket)
    n = partitions or events.sparkSession.sparkContext.defaultParallelism
    laid = (seg.select("request_id", "received_at", "client_key", "__us", "__seg")
            .repartition(n, "client_key", "__seg")
            .sortWithinPartitions("client_key", "__seg", "__us", "request_id"))
    return laid.mapInPandas(_replay(limit, horizon_us), OUT_SCHEMA)

"""The keyed rate limiter as a stream over the request log.

A client's state is its admitted requests of the last horizon. It is read from
the decisions written so far, so it needs no memory between micro-batches, idle
clients cost nothing, and a busy client's requests are spread over tasks as in
the batch form. Each micro-batch decides on its requests and on all known ones
from its earliest arrival time on: files in arrival order extend the decisions,
and a request that comes late gets its row and corrects the ones after it. The
newest decision on a request counts. Folders are named after the batch id and
replaced on a replay, so a restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarewatch.operators.ratelimit import rate_limit, request_events
from rarewatch.sources.tables import load_written
from rarewatch.streaming.scoring import request_stream

DECISIONS = "request_id string, received_at timestamp, client_key string, admitted boolean, batch long"


def _newest(decisions: DataFrame) -> DataFrame:
    """One row per request with its latest decision."""
    last = F.max_by(F.struct("client_key", "admitted"), "batch").alias("d")
    return decisions.groupBy("request_id", "received_at").agg(last).select("request_id", "received_at", "d.*")


def decide(batch: DataFrame, batch_id: int, folder: str, *, limit: int, horizon_seconds: int) -> None:
    """Write the decisions on a micro-batch, and on known requests from its earliest arrival on, to ``folder``."""
    events = request_events(batch)
    first = events.agg(F.min("received_at")).first()[0]
    if first is None:
        return
    written = load_written(batch.sparkSession, folder, DECISIONS)
    if written is not None:
        since = F.lit(first) - F.make_dt_interval(secs=F.lit(horizon_seconds))
        known = _newest(written.where((F.col("batch") < batch_id) & (F.col("received_at") >= since)))
        # Of the requests before, only admitted ones count; alone they are all admitted again.
        known = known.where((F.col("received_at") >= F.lit(first)) | F.col("admitted")).drop("admitted")
        events = known.unionByName(events).dropDuplicates(["request_id", "received_at"])
    decided = rate_limit(events, limit=limit, horizon_seconds=horizon_seconds).where(F.col("received_at") >= F.lit(first))
    decided.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")


def run_rate_limit_stream(spark: SparkSession, source_dir: str, out_dir: str, *, pattern: str = "*.parquet",
                          max_files: int | None = None, limit: int = 30, horizon_seconds: int = 60) -> None:
    """Process every available request file once; restartable from its checkpoint."""
    def write(batch: DataFrame, batch_id: int) -> None:
        decide(batch, batch_id, f"{out_dir}/decisions", limit=limit, horizon_seconds=horizon_seconds)

    q = (request_stream(spark, source_dir, pattern, max_files).writeStream.foreachBatch(write)
         .option("checkpointLocation", f"{out_dir}/_checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()


def read_decisions(spark: SparkSession, out_dir: str) -> DataFrame:
    """The decision on every request so far."""
    return _newest(spark.read.schema(DECISIONS).parquet(f"{out_dir}/decisions"))

"""Shadow scoring: a challenger scores live traffic beside the champion, and only the champion is acted on.

A request is scored at its first delivery. Retries share the time they were sent with it, so a micro-batch
looks for earlier deliveries only among requests sent on the same days. If files arrive out of order, a
request may be scored again for an earlier delivery; readers then take that one. Each micro-batch writes
into folders named after its id and replaces them on a replay, so restarts neither lose nor repeat records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarewatch.functions.columns import at_or_above
from rarewatch.operators.model import ScoringPipeline, side_by_side
from rarewatch.sources import requests as rq
from rarewatch.sources.tables import load_written
from rarewatch.streaming.scoring import DELIVERY_SCHEMA, day_number, request_stream

ID = ("request_id", "received_at", "record_index")
DAY = 86_400_000_000


def first_seen(batch: DataFrame, batch_id: int, folder: str) -> DataFrame:
    """The first delivery of every request in a micro-batch, without those that an earlier batch had already.

    They are written to ``folder`` by the day they were sent, and read back.
    """
    spark = batch.sparkSession
    new = rq.first_deliveries(batch).withColumn("day", day_number("sent_at"))
    written = load_written(spark, folder, f"{DELIVERY_SCHEMA}, batch long")
    if written is not None:
        days = [r[0] for r in new.select("day").distinct().collect()]
        known = written.where((F.col("batch") < batch_id) & F.col("day").isin(days)).groupBy(
            F.col("request_id").alias("__id")).agg(F.min("received_at").alias("__at"))
        new = new.join(known, (F.col("request_id") == F.col("__id")) & (F.col("__at") <= F.col("received_at")), "left_anti")
    path = f"{folder}/batch={batch_id}"
    new.write.mode("overwrite").partitionBy("day").parquet(path)
    return spark.read.schema(DELIVERY_SCHEMA).parquet(path).drop("day")


def decisions(records: DataFrame, champion: ScoringPipeline, challenger: ScoringPipeline) -> DataFrame:
    """Both scores and decisions of every valid record; ``is_fraud``, which is acted on, is the champion's."""
    pair = {"champion": champion, "challenger": challenger}
    both = side_by_side(records, pair, ID)
    both = both.withColumns({f"{n}_flagged": at_or_above(n, F.lit(float(p.threshold))) for n, p in pair.items()})
    return both.select(*ID, F.col("champion").alias("champion_score"), F.col("challenger").alias("challenger_score"),
                       "champion_flagged", "challenger_flagged", F.col("champion_flagged").alias("is_fraud"))


def run_shadow_stream(spark: SparkSession, source_dir: str, champion: ScoringPipeline, challenger: ScoringPipeline,
                      out_dir: str, *, pattern: str = "*.parquet", max_files: int | None = None) -> None:
    """Score every available request file with both models and stop; restartable."""
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = rq.parse_records(first_seen(batch, batch_id, f"{out_dir}/deliveries"), dedup=False)
        parsed.write.mode("overwrite").parquet(f"{out_dir}/records/batch={batch_id}")
        records = batch.sparkSession.read.schema(parsed.schema).parquet(f"{out_dir}/records/batch={batch_id}")
        rq.validate_records(records).where("not valid").select(*ID, "errors").write.mode("overwrite").parquet(
            f"{out_dir}/quarantine/batch={batch_id}")
        decisions(records.where(rq.is_valid()), champion, challenger).write.mode("overwrite").parquet(
            f"{out_dir}/decisions/batch={batch_id}")

    query = (request_stream(spark, source_dir, pattern, max_files).writeStream.foreachBatch(write)
             .option("checkpointLocation", f"{out_dir}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()


def read_decisions(spark: SparkSession, out_dir: str) -> DataFrame:
    """The decisions for the earliest delivery of every request."""
    first = spark.read.parquet(f"{out_dir}/deliveries").groupBy("request_id").agg(F.min("received_at").alias("received_at"))
    return spark.read.parquet(f"{out_dir}/decisions").drop("batch").join(first, ["request_id", "received_at"])


def daily_differences(decided: DataFrame) -> DataFrame:
    """Per UTC day of arrival: what each model flagged, how often they disagree, and the mean change of the score."""
    day = F.timestamp_micros(F.floor(F.unix_micros("received_at") / F.lit(DAY)) * F.lit(DAY))
    a, b = F.col("champion_flagged"), F.col("challenger_flagged")
    return decided.groupBy(day.alias("day")).agg(
        F.count("*").alias("n_records"), F.count_if(a).alias("champion_flagged"), F.count_if(b).alias("challenger_flagged"),
        F.count_if(a & b).alias("both_flagged"), F.avg((a != b).cast("double")).alias("disagreement"),
        F.avg(F.col("challenger_score") - F.col("champion_score")).alias("mean_score_change"))

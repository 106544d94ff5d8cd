"""Jobs over the scoring request log: parsing, record validation, quarantine counts, retries, rate limits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarewatch.operators import history, ratelimit
from rarewatch.session import checkpointed, new_folder
from rarewatch.sources import requests as rq
from rarewatch.sources.tables import load


def utc_day(ts: str):
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))


def parse_score_requests(spark: SparkSession, tables: str) -> DataFrame:
    """One typed row per request record, keeping each record's position in its batch."""
    parsed = rq.parse_records(load(spark, tables, "score_requests"))
    return parsed.drop("batch_size", "is_batch")


def validated(spark: SparkSession, tables: str) -> DataFrame:
    parsed = checkpointed(rq.parse_records(load(spark, tables, "score_requests")))
    return rq.validate_records(parsed)


def validate_request_records(spark: SparkSession, tables: str, *, out_dir: str | None = None) -> DataFrame:
    """Error codes and validity of every request record; writes valid and quarantined records apart."""
    v = validated(spark, tables)
    out = out_dir or new_folder(spark, "request-records")
    v.filter("valid").drop("errors", "valid").write.mode("overwrite").parquet(f"{out}/valid")
    v.filter(~F.col("valid")).write.mode("overwrite").parquet(f"{out}/quarantine")
    written = spark.read.parquet(f"{out}/valid").select("request_id", "received_at", "record_index").withColumn(
        "errors", F.array().cast("array<string>")).withColumn("valid", F.lit(True))
    bad = spark.read.parquet(f"{out}/quarantine").select("request_id", "received_at", "record_index", "errors", "valid")
    return written.unionByName(bad)


def quarantine_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantined records and distinct requests per UTC day of arrival and error code."""
    v = validated(spark, tables).filter(~F.col("valid"))
    e = v.select("request_id", utc_day("received_at").alias("day"), F.explode("errors").alias("error"))
    return e.groupBy("day", "error").agg(F.count("*").alias("records"),
                                         F.countDistinct("request_id").alias("requests")).select(
        "day", "error", F.col("records").cast("bigint").alias("records"),
        F.col("requests").cast("bigint").alias("requests"))


def dedup_request_log(spark: SparkSession, tables: str) -> DataFrame:
    """One row per request id: first and last arrival, distinct arrivals, deliveries, and whether it was retried."""
    log = load(spark, tables, "score_requests")
    per = log.groupBy("request_id", "received_at").agg(F.count("*").alias("n"))
    agg = per.groupBy("request_id").agg(F.min("received_at").alias("first_received_at"),
                                        F.max("received_at").alias("last_received_at"),
                                        F.count("*").alias("receptions"), F.sum("n").alias("deliveries"))
    return agg.select("request_id", "first_received_at", "last_received_at",
                      F.col("receptions").cast("bigint").alias("receptions"),
                      F.col("deliveries").cast("bigint").alias("deliveries"),
                      (F.col("receptions") > 1).alias("retried"))


def keyed_rate_limit(spark: SparkSession, tables: str, *, limit: int = 30, horizon_seconds: int = 60) -> DataFrame:
    """Per client, admit a request while fewer than ``limit`` admitted ones arrived in the previous minute."""
    log = load(spark, tables, "score_requests")
    events = ratelimit.request_events(log)
    return ratelimit.rate_limit(events, limit=limit, horizon_seconds=horizon_seconds)


def client_velocity_features(spark: SparkSession, tables: str) -> DataFrame:
    """Each valid record with its client's last hour and day: how many records, and their mean amount.

    Records count by the time they were sent, so late arrivals count too and later traffic never does.
    """
    first = rq.first_deliveries(load(spark, tables, "score_requests"))
    records = rq.parse_records(first, dedup=False).where(rq.is_valid()).select(
        "request_id", "record_index", "client_host", "sent_at", "Amount")
    return history.with_history(checkpointed(records), "client_host", "sent_at", "Amount").withColumnsRenamed(
        {"mean_24h": "mean_amount_24h", "ratio": "amount_ratio"})

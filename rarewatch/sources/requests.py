"""Scoring request logs: one typed row per record of each JSON payload, and record validation.

A payload is one record object or ``{"transactions": [records]}``. Fields are
parsed as text so that the JSON tokens NaN, Infinity and -Infinity stay apart
from strings: Spark renders those tokens as quoted text while real strings keep
no quotes. A JSON number is taken as is, a string holding a decimal number is
read as that number, and anything else becomes null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rarewatch.functions.columns import text_to_double
from rarewatch.profiles import CARD

FIELDS = CARD.features
MAX_BATCH = 1000
CONTEXT = ("request_id", "received_at", "client_host", "sent_at")

# Raw request log columns, for reading the log as a stream with an explicit schema.
REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("client_host", T.StringType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])


def payload_schema(fields: Sequence[str] = FIELDS) -> T.StructType:
    record = T.StructType([T.StructField(f, T.StringType()) for f in fields])
    return T.StructType([T.StructField("transactions", T.ArrayType(record)), *record.fields,
                         T.StructField("_corrupt_record", T.StringType())])


def json_number(c: Column) -> Column:
    """A field parsed as text: JSON NaN/Infinity tokens, numbers, or numeric strings as double; else null."""
    return (F.when(c == F.lit('"NaN"'), F.lit(float("nan")))
            .when(c == F.lit('"Infinity"'), F.lit(float("inf")))
            .when(c == F.lit('"-Infinity"'), F.lit(float("-inf")))
            .otherwise(text_to_double(c)))


def first_deliveries(log: DataFrame) -> DataFrame:
    """The earliest delivery of every request id; retries and copies drop out."""
    others = [c for c in log.columns if c != "request_id"]
    return log.groupBy("request_id").agg(F.min_by(F.struct(*others), "received_at").alias("first")).select(
        "request_id", "first.*")


def parse_records(requests: DataFrame, fields: Sequence[str] = FIELDS, *, dedup: bool = True) -> DataFrame:
    """One row per record: context, record_index, status ("ok", "malformed", "empty"), fields as double.

    Rows equal in (request_id, received_at) are one delivery and parse once
    (streams drop re-deliveries before parsing and pass ``dedup=False``).
    Hidden helpers ``batch_size`` and ``is_batch`` support validation and audit ids.

    Each payload is parsed and judged once, and each field converted once: ``inline`` and ``explode``
    hand on finished values, while plain columns would be evaluated again by every later expression
    that names them, once per record of a batch.
    """
    d = requests.dropDuplicates(["request_id", "received_at"]) if dedup else requests
    # As the only element of an array, text after the record is an error instead of being passed over.
    listed = F.from_json(F.concat(F.lit("["), "payload", F.lit("]")), T.ArrayType(payload_schema(fields)),
                         {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})
    closed = F.col("payload").rlike(r"\}\s*$")
    p = d.select(*CONTEXT, F.inline(F.array(F.struct(F.when(closed, listed).alias("__l")))))
    record, txs = F.col("__l")[0], F.col("__l")[0]["transactions"]
    ok = F.coalesce((F.size("__l") == 1) & record.isNotNull(), F.lit(False))
    is_batch = ok & txs.isNotNull()
    blank = F.array(F.lit(None).cast(T.StructType([T.StructField(f, T.StringType()) for f in fields])))
    raw = (F.when(~ok | (is_batch & (F.size(txs) == 0)), blank).when(is_batch, txs)
           .otherwise(F.array(F.struct(*[record[f].alias(f) for f in fields]))))
    status = F.when(~ok, F.lit("malformed")).when(is_batch & (F.size(txs) == 0), F.lit("empty")).otherwise(F.lit("ok"))
    size = F.when(is_batch, F.size(txs)).when(ok, F.lit(1))
    judged = p.select(*CONTEXT, F.inline(F.array(F.struct(status.alias("status"), size.alias("batch_size"),
                                                          is_batch.alias("is_batch"), raw.alias("__raw")))))
    numbers = F.transform("__raw", lambda r: F.struct(*[json_number(r[f]).alias(f) for f in fields]))
    records = judged.select(*CONTEXT, "status", "batch_size", "is_batch", F.posexplode(numbers).alias("__pos", "__r"))
    return records.select(*CONTEXT, F.when(F.col("status") == "ok", F.col("__pos")).cast("int").alias("record_index"),
                          "status", *[F.col(f"__r.{f}").alias(f) for f in fields], "batch_size", "is_batch")


def record_errors(fields: Sequence[str] = FIELDS, non_negative: Sequence[str] = CARD.non_negative) -> Column:
    """Distinct error codes of a parsed record, sorted ascending; empty for a valid record."""
    ok = F.col("status") == "ok"
    codes = [F.when(F.col("status") == "malformed", F.lit("malformed")),
             F.when(F.col("status") == "empty", F.lit("empty_batch")),
             F.when(ok & (F.col("batch_size") > MAX_BATCH), F.lit("batch_too_large"))]
    for f in fields:
        x = F.col(f)
        codes.append(F.when(ok & x.isNull(), F.lit(f"missing:{f}")))
        codes.append(F.when(ok & (F.isnan(x) | (F.abs(x) == F.lit(float("inf")))), F.lit(f"non_finite:{f}")))
    for f in non_negative:
        codes.append(F.when(ok & (F.col(f) < 0), F.lit(f"negative:{f}")))
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*codes))))


def validate_records(parsed: DataFrame) -> DataFrame:
    """Parsed records with ``errors`` and ``valid``; a bad record does not reject its batch except by size."""
    return parsed.withColumn("errors", record_errors()).withColumn("valid", F.size("errors") == 0)


def is_valid(fields: Sequence[str] = FIELDS, non_negative: Sequence[str] = CARD.non_negative) -> Column:
    """Row predicate equal to an empty error list, as a plain conjunction the planner handles cheaply."""
    cond = (F.col("status") == "ok") & (F.col("batch_size") <= MAX_BATCH)
    for f in fields:
        x = F.col(f)
        cond = cond & x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    for f in non_negative:
        cond = cond & (F.col(f) >= 0)
    return cond


def valid_records(requests: DataFrame) -> DataFrame:
    """The valid records of a request log, each delivery once."""
    return parse_records(requests).filter(is_valid())

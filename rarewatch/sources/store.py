"""Stores: scored rows partitioned by dataset, and keyed tables merged by latest timestamp.

The prediction store replaces a dataset's partition when it is written again.
A merged table keeps numbered snapshots ``v=<n>``; a merge reads the latest
snapshot, combines it with the increment, keeps the latest row per key and
writes the next snapshot, so re-merging the same rows, or increments in any
order, gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def write_partitioned(df: DataFrame, path: str, by: str) -> None:
    """Write ``df`` partitioned by ``by``; partitions present in ``df`` replace their stored copies."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(path)


def read_partitioned(spark: SparkSession, path: str, columns: Sequence[str], schema) -> DataFrame:
    """Read the whole store back with the original column order and types."""
    return spark.read.schema(schema).parquet(path).select(*columns)


def _latest_version(spark: SparkSession, path: str) -> int | None:
    try:
        r = spark.read.parquet(path).agg(F.max("v").alias("v")).collect()[0]["v"]
    except AnalysisException:
        return None
    return None if r is None else int(r)


def read_latest(spark: SparkSession, path: str) -> DataFrame | None:
    """The latest snapshot of a merged table, or None before the first merge."""
    v = _latest_version(spark, path)
    if v is None:
        return None
    return spark.read.parquet(path).filter(F.col("v") == v).drop("v")


def merge_latest(increment: DataFrame, path: str, keys: Sequence[str], order: str) -> DataFrame:
    """Merge ``increment`` into the table at ``path``: per key the row with the greatest ``order`` wins."""
    spark = increment.sparkSession
    current = read_latest(spark, path)
    rows = increment if current is None else current.unionByName(increment.select(*current.columns))
    others = [c for c in rows.columns if c not in keys]
    merged = rows.groupBy(*keys).agg(F.max_by(F.struct(*others), order).alias("__r")).select(*keys, "__r.*")
    v = (_latest_version(spark, path) or 0) + 1
    merged.write.mode("overwrite").parquet(f"{path}/v={v}")
    return read_latest(spark, path)

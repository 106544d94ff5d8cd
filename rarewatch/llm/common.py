"""Shared helpers: intermediate tables in the session's shared folder and text batches inside tasks."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarewatch.session import ship_package, work_root


#: Documents that are sent to a Python worker at a time; whole texts fill memory sooner than short rows.
ROWS_PER_BATCH = 1000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into a new folder under the shared work root and read it back.

    Later steps start from the files, so losing an executor does not repeat the work behind them.
    """
    path = f"{work_root(df.sparkSession)}/corpus/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_keys(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a number in ``_row`` that no other row has, whatever their ids; written, so that it stays the same."""
    return stored(docs.withColumn("_row", F.monotonically_increasing_id()), name)


def id_and_text(docs: DataFrame, *more: str) -> DataFrame:
    """The two columns that text operators read, and those named; other columns never reach a task.

    From then on the session sends at most ``ROWS_PER_BATCH`` rows to a Python worker at a time.
    """
    ship_package(docs.sparkSession)
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), *more)


def text_batches(batches: Iterable[pa.RecordBatch], rows: int = 512) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts (null as empty) of at most ``rows`` documents at a time."""
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            part = batch.slice(first, rows)
            yield part.column(0).to_pylist(), [text or "" for text in part.column(1).to_pylist()]


def arrow_rows(names: list[str], types: list[pa.DataType], columns: list) -> pa.RecordBatch:
    """One record batch from Python or numpy columns."""
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

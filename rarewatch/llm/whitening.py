"""Whiten embeddings: uncorrelated components of variance one, from an exact covariance.

Components are scaled to whole numbers, so their scatter matrix ``n * sum(x x') - S S'`` is exact
however large the table or its mean is, and so is its characteristic polynomial. See ``eigen``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarewatch.llm.common import arrow_rows, stored
from rarewatch.llm.eigen import largest_eigenpairs
from rarewatch.llm.vectors import matrix_of, moments, whole_vectors
from rarewatch.session import ship_package
from rarewatch.sources.tables import load

LONG = (1 << 63) - 1


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``n * x - S`` for every row, exactly."""
    if n * int(np.abs(x).max(initial=0)) + max(abs(int(s)) for s in sums) <= LONG:
        return x * n - sums.astype(np.int64)
    return x.astype(object) * n - sums


def _squares(deviations: np.ndarray) -> list:
    """Sum of squares of each row; null where it exceeds a long."""
    most = max(int(np.abs(deviations).max(initial=0)), 1)
    if most * most * deviations.shape[1] > LONG:
        deviations = deviations.astype(object)
    return [int(v) if v <= LONG else None for v in (deviations * deviations).sum(axis=1)]


def largest_covariance_error(rows: DataFrame, column: str, size: int) -> float:
    """Largest absolute entry of the covariance of array ``column``, less the identity; 0 for no rows."""
    means = rows.agg(*[F.avg(F.col(column)[i]).alias(f"m{i}") for i in range(size)]).first()
    centre = np.array([m or 0.0 for m in means])

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((size, size)), 0
        for batch in batches:
            values = matrix_of(batch.column(0), size, np.float64) - centre
            total += values.T @ values
            n += len(values)
        yield arrow_rows(["cell", "total", "n"], [pa.int32(), pa.float64(), pa.int64()],
                         [np.arange(size * size), total.ravel(), np.full(size * size, n)])

    found = (rows.select(column).mapInArrow(add, "cell int, total double, n long").groupBy("cell")
             .agg((F.sum("total") / F.sum("n")).alias("value"))
             .select(F.max(F.abs(F.col("value") - F.when(F.col("cell") % (size + 1) == 0, 1.0).otherwise(0.0)))))
    return found.first()[0] or 0.0


def whitened(vectors: DataFrame, components: int) -> DataFrame:
    """``(vec_id, component, n, deviation, whitened, explained, identity_error)`` of whole-number vectors.

    ``vectors`` has ``vec_id`` and a whole-number array ``x``. Components are the leading
    eigenvectors of the covariance of all rows, numbered from 1; ``whitened`` is a row's centred
    value along one, over its standard deviation. ``deviation`` is the row's squared distance from
    the mean, times ``n`` squared (null where that exceeds a long); ``explained`` is the component's
    share of the variance. ``identity_error`` is measured on the written result.

    Repeated rows count each time, and so do rows without an id. If lengths differ, only vectors of the most common
    length take part (of the longer one on ties). Directions without variance have no component; an
    empty table, or one of equal rows, gives no rows.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    common = (vectors.where(F.size("x") > 0).groupBy(F.size("x").alias("size")).count()
              .orderBy(F.desc("count"), F.desc("size")).first())
    if common is None:
        return spark.createDataFrame([], schema)
    size = common["size"]
    vectors = vectors.where(F.size("x") == size)
    n, sums, products = moments(vectors, size)
    scatter = products * n - np.outer(sums, sums)
    values, axes = largest_eigenpairs(spark, scatter, components)
    if not len(values):
        return spark.createDataFrame([], schema)
    weights = (axes / np.sqrt(values)[:, None]).T

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            deviations = _deviations(matrix_of(batch.column(1), size), n, sums)
            yield arrow_rows(["vec_id", "deviation", "whitened"], [pa.int64(), pa.int64(), pa.list_(pa.float64())],
                             [batch.column(0), _squares(deviations), list(deviations.astype(np.float64) @ weights)])

    rows = stored(vectors.select("vec_id", "x").mapInArrow(project, "vec_id long, deviation long, whitened array<double>"),
                  "whitened")
    error = largest_covariance_error(rows, "whitened", len(values))
    shares = F.array(*[F.lit(float(v) / int(np.trace(scatter))) for v in values])
    return (rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    shares[F.col("at")].alias("explained"), F.lit(error).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 32 leading whitened components of every embedding."""
    return whitened(whole_vectors(load(spark, tables_dir, "embeddings"), "embedding", scale=64), components=32)

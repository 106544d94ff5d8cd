"""Embeddings as vectors of whole numbers, with exact sums of their products."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarewatch.llm.common import arrow_rows

#: Below this, sums of products of whole numbers are exact in double precision.
EXACT = float(1 << 53)


def whole_vectors(table: DataFrame, vector: str, scale: int) -> DataFrame:
    """``(vec_id, x)`` with ``x = floor(scale * component)``, computed in double precision.

    Vectors that are null or hold null or non-finite components are left out.
    """
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return table.where(F.col(vector).isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform(vector, lambda c: F.floor(c.cast("double") * scale).cast("long")).alias("x"))


def matrix_of(column: pa.Array, size: int, dtype=np.int64) -> np.ndarray:
    """A list column whose lists all have ``size`` elements as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False).reshape(len(column), size)


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` of whole numbers without rounding or overflow."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if most < EXACT:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a.astype(object) @ b.astype(object)


def moments(vectors: DataFrame, size: int) -> tuple[int, np.ndarray, np.ndarray]:
    """``(n, S, M)`` of whole-number vectors of ``size`` components: their number, sum and sum of outer products.

    Exact, up to 38 digits. Each task adds up its own rows; what is shuffled and collected depends on
    ``size`` alone.
    """
    rows, columns = np.triu_indices(size + 1)

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1), dtype=object)
        for batch in batches:
            x = matrix_of(batch.column(0), size)
            x = np.concatenate([np.ones((len(x), 1), dtype=np.int64), x], axis=1)
            total += exact_products(x.T, x)
        yield arrow_rows(["cell", "total"], [pa.int32(), pa.decimal128(38, 0)],
                         [np.arange(len(rows)), [Decimal(int(v)) for v in total[rows, columns]]])

    found = vectors.select("x").mapInArrow(add, "cell int, total decimal(38,0)").groupBy("cell").agg(F.sum("total")).collect()
    full = np.zeros((size + 1, size + 1), dtype=object)
    for cell, total in found:
        full[rows[cell], columns[cell]] = full[columns[cell], rows[cell]] = int(total)
    return int(full[0, 0]), full[0, 1:], full[1:, 1:]

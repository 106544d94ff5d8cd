"""Assign vectors to their nearest centroid, ruling most centroids out by a few rotated coordinates.

Vectors are stored once with their leading principal coordinates and the length of what these leave
out. The squared distance to a centroid is at least the squared distance in those coordinates plus
the squared difference of the two remainders. Only centroids whose bound does not exceed the best
distance found so far are compared in full, in whole numbers, so the result is exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarewatch.llm.common import arrow_rows, stored
from rarewatch.llm.vectors import matrix_of, moments, whole_vectors
from rarewatch.session import ship_package
from rarewatch.sources.tables import load

#: Principal coordinates stored for each vector.
LEADING = 16
#: Squares of components below this, and their sums over a vector, fit into 64 bits.
SMALL = 1 << 25


class Rotation:
    """The leading principal axes of a table, and the length of what they leave out of a vector."""

    def __init__(self, n: int, sums: np.ndarray, products: np.ndarray):
        scatter = (products * n - np.outer(sums, sums)).astype(np.float64)
        self.axes = np.linalg.eigh(scatter)[1][:, ::-1][:, :LEADING]
        self.centre = sums.astype(np.float64) / n

    def __call__(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        centred = x.astype(np.float64) - self.centre
        leading = centred @ self.axes
        return leading, np.linalg.norm(centred - leading @ self.axes.T, axis=1)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between matching rows."""
    if max(np.abs(a).max(initial=0), np.abs(b).max(initial=0)) >= SMALL:
        a, b = a.astype(object), b.astype(object)
    return ((a - b) ** 2).sum(axis=1)


def nearest(x: np.ndarray, leading: np.ndarray, rest: np.ndarray, centroids: np.ndarray,
            rotation: Rotation) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest centroid, ties to the smaller number, and its exact squared distance."""
    own_leading, own_rest = rotation(centroids)
    lengths = (leading ** 2).sum(axis=1), (own_leading ** 2).sum(axis=1)
    bounds = lengths[0][:, None] + lengths[1] - 2 * leading @ own_leading.T + (rest[:, None] - own_rest) ** 2
    # Rounding moves a bound by far less than this; whole distances decide whatever is left.
    size = np.abs(x).max(initial=0) + np.abs(centroids).max(initial=0) + np.abs(rotation.centre).max(initial=0)
    bounds -= 1e-12 * x.shape[1] ** 2 * (1 + float(size)) ** 2
    cluster = np.argmin(bounds, axis=1)
    distance = squared_distances(x, centroids[cluster])
    for k in range(len(centroids)):
        rows = np.flatnonzero((bounds[:, k] <= distance.astype(np.float64)) & (cluster != k))
        found = squared_distances(x[rows], centroids[np.full(len(rows), k)])
        nearer = (found < distance[rows]) | ((found == distance[rows]) & (k < cluster[rows]))
        cluster[rows[nearer]] = k
        distance[rows[nearer]] = found[nearer]
    return cluster, distance


def first_centroids(vectors: DataFrame, count: int) -> np.ndarray:
    """The ``count`` vectors with the smallest SHA-256 of ``1:<vec_id>``."""
    order = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    chosen = vectors.where("vec_id is not null").select(order.alias("digest"), "x").orderBy("digest", "x").limit(count)
    return np.array([row.x for row in chosen.collect()], dtype=np.int64)


def clusters(vectors: DataFrame, count: int, rounds: int) -> DataFrame:
    """``(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256)`` of whole-number vectors.

    ``vectors`` has ``vec_id`` and arrays ``x`` of one length. In each round every vector goes to its
    nearest centroid, which then moves to the floor of its vectors' mean; a centroid without vectors
    stays. ``distance`` is squared; sums of distances must fit into a long.

    Repeated rows count each time. Rows without an id are clustered but start no centroid; fewer
    vectors than ``count`` start fewer centroids; an empty table gives no rows.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    centroids = first_centroids(vectors, count)
    if not len(centroids):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, "
                                         "centroid_sha256 string")
    size = centroids.shape[1]
    rotation = Rotation(*moments(vectors, size))

    def rotate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leading, rest = rotation(matrix_of(batch.column(1), size))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(leading), pa.list_(pa.float64())), pa.array(rest)],
                                             ["vec_id", "x", "leading", "rest"])

    rotated = stored(vectors.select("vec_id", "x").mapInArrow(
        rotate, "vec_id long, x array<long>, leading array<double>, rest double"), "rotated-vectors")

    def assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x = matrix_of(batch.column(1), size)
        leading = matrix_of(batch.column(2), rotation.axes.shape[1], np.float64)
        return x, *nearest(x, leading, batch.column(3).to_numpy(), centroids, rotation)

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, held = np.zeros((len(centroids), size), dtype=object), np.zeros(len(centroids), dtype=np.int64)
        for batch in batches:
            x, cluster, _ = assigned(batch, centroids)
            for k in np.unique(cluster):
                own = x[cluster == k]
                total[k] += own.sum(axis=0) if np.abs(own).max() < 1 << 40 else own.astype(object).sum(axis=0)
                held[k] += len(own)
        cells = [[Decimal(int(v)) for v in row] for row in total]
        yield arrow_rows(["cluster", "n", "total"], [pa.int32(), pa.int64(), pa.list_(pa.decimal128(38, 0))],
                         [np.arange(len(centroids)), held, cells])

    for _ in range(rounds):
        sums = rotated.mapInArrow(add, "cluster int, n long, total array<decimal(38,0)>").where("n > 0")
        moved = sums.groupBy("cluster").agg(F.sum("n"), *[F.sum(F.col("total")[i]) for i in range(size)]).collect()
        centroids = centroids.copy()
        for cluster, n, *total in moved:
            centroids[cluster] = [int(t) // n for t in total]

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, cluster, distance = assigned(batch, centroids)
            yield arrow_rows(["vec_id", "cluster", "distance"], [pa.int64(), pa.int32(), pa.int64()],
                             [batch.column(0), cluster, distance])

    rows = stored(rotated.mapInArrow(assign, "vec_id long, cluster int, distance long"), "clusters")
    inertia = dict(rows.groupBy("cluster").agg(F.sum("distance")).collect())
    per_cluster = F.array(*[F.lit(inertia.get(k, 0)).cast("long") for k in range(len(centroids))])
    digests = F.array(*[F.lit(hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()) for c in centroids])
    return rows.select("*", per_cluster[F.col("cluster")].alias("cluster_inertia"),
                       F.lit(sum(inertia.values())).cast("long").alias("inertia"), digests[F.col("cluster")].alias("centroid_sha256"))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen clusters of the embeddings with 64 components, after three rounds."""
    vectors = whole_vectors(load(spark, tables_dir, "embeddings"), "embedding", scale=64).where(F.size("x") == 64)
    return clusters(vectors, count=16, rounds=3)

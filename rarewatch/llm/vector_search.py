"""Exact top-k search by inner product, a block of candidates at a time.

Vectors are stored in blocks of neighbouring ids, each with its forward index (the matrix of its
vectors) and each term's largest and smallest value. A query's score in a block cannot exceed the
sum over terms of its weight times the term's extreme. Blocks are taken in the order of that bound;
the search stops once the bound falls below the k-th best score so far, so the result is exact.

Queries are a stated set. They meet the candidates in groups: chunks of blocks are dealt out to all
tasks, every group of queries visits each task, and the chunks' best scores are merged by query.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rarewatch.llm.common import arrow_rows, stored
from rarewatch.session import ship_package
from rarewatch.sources.tables import load

#: Vectors in a block, in a chunk of blocks, and in a group of queries.
BLOCK, CHUNK, GROUP = 256, 4096, 512
#: Below this, sums of products of whole numbers are exact in double precision.
EXACT = float(1 << 53)


def quantised(table: DataFrame, vector: str, scale: int) -> DataFrame:
    """``(vec_id, x)`` with ``x = floor(scale * component)`` in whole numbers.

    Rows with a null id, and vectors that are null, empty or hold null or non-finite components,
    take no part.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (table.where(F.col("vec_id").isNotNull() & F.col(vector).isNotNull() & (F.size(vector) > 0)).where(finite)
            .select(F.col("vec_id").cast("long").alias("vec_id"),
                    F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("x")))


def numbered(vectors: DataFrame) -> DataFrame:
    """``vectors`` in the order of ``vec_id`` with a number in ``_row`` that tells rows with the same id apart; written."""
    ordered = vectors.repartitionByRange("vec_id").sortWithinPartitions("vec_id", "x")
    return stored(ordered.withColumn("_row", F.monotonically_increasing_id()), "numbered-vectors")


def _packed(rows: DataFrame, size: int) -> DataFrame:
    """Rows of neighbouring ids packed into matrices of at most ``size`` vectors of one length."""
    key = "_row" if "_row" in rows.columns else "vec_id"

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys, vectors = batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2)
            lengths = vectors.value_lengths().to_numpy()
            values = vectors.flatten().to_numpy()
            first = np.cumsum(lengths) - lengths
            for dim in np.unique(lengths):
                own = np.flatnonzero(lengths == dim)
                matrix = values[first[own][:, None] + np.arange(dim)]
                for k in range(0, len(own), size):
                    part = slice(k, k + size)
                    yield arrow_rows(["dim", "ids", "keys", "matrix"], [pa.int32(), *[pa.binary()] * 3],
                                     [[dim], [ids[own[part]].tobytes()], [keys[own[part]].tobytes()],
                                      [matrix[part].tobytes()]])

    return (rows.select("vec_id", F.col(key).alias("_key"), "x").repartitionByRange("vec_id")
            .sortWithinPartitions("vec_id", "_key").mapInArrow(pack, "dim int, ids binary, keys binary, matrix binary"))


def _longs(values: bytes) -> np.ndarray:
    return np.frombuffer(values, dtype=np.int64)


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number rows."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if most < EXACT:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def best_in_blocks(query_ids: np.ndarray, queries: np.ndarray, blocks: list[tuple[np.ndarray, np.ndarray]],
                   k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's ``k`` best ``(query_id, vec_id, score)`` over the blocks, ties to smaller ids, itself left out."""
    high, low = (np.array([f(m, axis=0) for _, m in blocks]) for f in (np.max, np.min))
    bounds = _product(np.maximum(queries, 0), high) + _product(np.minimum(queries, 0), low)
    order = np.argsort(-bounds, axis=1, kind="stable")
    least = np.iinfo(np.int64).min
    scores = np.full((len(queries), k), least)
    ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    for step in range(len(blocks)):
        block_of = order[:, step]
        open_queries = np.flatnonzero(bounds[np.arange(len(queries)), block_of] >= scores[:, -1])
        if not len(open_queries):
            break
        for b in np.unique(block_of[open_queries]):
            own = open_queries[block_of[open_queries] == b]
            names, vectors = blocks[b]
            found = _product(queries[own], vectors)
            found[names[None, :] == query_ids[own, None]] = least
            all_scores = np.concatenate([scores[own], found], axis=1)
            all_ids = np.concatenate([ids[own], np.where(found == least, np.iinfo(np.int64).max, names[None, :])], axis=1)
            best = np.lexsort((all_ids, ~all_scores), axis=1)[:, :k]  # ~x falls as x rises, without overflow
            scores[own], ids[own] = np.take_along_axis(all_scores, best, 1), np.take_along_axis(all_ids, best, 1)
    real = ids != np.iinfo(np.int64).max
    return np.repeat(query_ids, k).reshape(-1, k)[real], ids[real], scores[real]


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` highest inner products among ``vectors``.

    Both tables have ``vec_id`` and a whole-number array ``x``. A query's own row is left out; ties
    go to the smaller ``vec_id``; vectors of another length are not comparable and never match;
    fewer candidates than ``k`` are all returned. Empty tables give no rows.

    If rows repeat an id, take both tables from ``numbered`` vectors: then every query row has its own
    ``k`` results, and other rows with its id are candidates. Otherwise ids must be unique.
    """
    ship_package(vectors.sparkSession)
    partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salts = max(1, min(partitions, -(-vectors.count() // CHUNK)))
    chunks = _packed(vectors, CHUNK).withColumn("salt", F.pmod(F.hash("keys"), F.lit(salts)))
    groups = (_packed(queries, GROUP).withColumnsRenamed({"ids": "query_ids", "keys": "query_keys", "matrix": "queries"})
              .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                ids, keys, query_ids, query_keys = (_longs(row[c]) for c in ("ids", "keys", "query_ids", "query_keys"))
                vectors, queries = (_longs(row[c]).reshape(-1, row["dim"]) for c in ("matrix", "queries"))
                blocks = [(keys[b:b + BLOCK], vectors[b:b + BLOCK]) for b in range(0, len(keys), BLOCK)]
                asked, found, scores = best_in_blocks(query_keys, queries, blocks, k)
                # Keys rise with ids in a chunk and in a group, so both lead back to the ids.
                yield arrow_rows(["query_id", "query_key", "vec_id", "score"], [pa.int64()] * 4,
                                 [query_ids[np.searchsorted(query_keys, asked)], asked, ids[np.searchsorted(keys, found)], scores])

    # Spark takes a matrix for a hundred bytes and would broadcast all of them; both sides are shuffled instead.
    found = (groups.join(chunks.hint("merge"), ["dim", "salt"]).drop("salt")
             .mapInArrow(search, "query_id long, query_key long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_key").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five embeddings with the highest inner product for every fiftieth one."""
    vectors = numbered(quantised(load(spark, tables_dir, "embeddings"), "embedding", scale=256))
    return top_inner_products(vectors, vectors.where("vec_id % 50 = 0"), k=5)

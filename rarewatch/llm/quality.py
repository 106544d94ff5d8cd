"""Document quality by hierarchical empirical Bayes: the text's evidence and its site's record.

A logistic regression on the shape of the text (repetition, symbols, capitals, menus) gives each
document's own evidence. Documents also inherit the record of where they come from: the share of
good documents of a site is shrunk toward the share of all documents, and that of a path within the
site toward the site's, the more strongly the fewer documents it has. How strongly is itself
estimated from how much sites, and paths, differ. The path's share then replaces the overall share
as the prior of the document's evidence.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarewatch.llm.common import arrow_rows, stored
from rarewatch.llm.logistic import fit, labelled_sample
from rarewatch.session import ship_package
from rarewatch.sources.tables import load

#: Documents with a smaller probability of being good are rejected.
LEAST_QUALITY = 0.5
#: Bounds of the weight, in documents, that a site's or path's prior can have.
PRIOR_WEIGHT = (2.0, 1000.0)
FEATURES = ["repeats", "variety", "symbols", "capitals", "menus", "blank"]
_CLASS = np.zeros(256, dtype=np.uint8)
_CLASS[np.frombuffer(b"#$%&*!~^_=<>{}\\@", dtype=np.uint8)] = 1
_CLASS[ord("A"):ord("Z") + 1] = 2
_CLASS[ord("|")] = 3


def shape(text: str) -> list[float]:
    """Shares between 0 and 1 that tell running text from junk, in the order of ``FEATURES``."""
    words = text.split()
    if not words:
        return [0.0, 0.0, 0.0, 0.0, 0.0, 1.0]
    raw = np.frombuffer(text.encode(), dtype=np.uint8)
    _, symbols, capitals, bars = np.bincount(_CLASS[raw], minlength=4) / len(raw)
    repeats = sum(map(str.__eq__, words, words[1:])) / len(words)
    variety = len(set(words)) / len(words) ** 0.8  # distinct words grow slower than words
    return [repeats, min(variety, 1.0), min(4 * symbols, 1.0), capitals, min(8 * bars, 1.0), 0.0]


def _prior_weight(groups: DataFrame, prior: str) -> float:
    """How many documents the prior is worth, by how far the groups' shares scatter around it.

    ``groups`` has ``n``, ``good`` (the sum of probabilities) and the ``prior`` share.
    """
    p = F.col(prior)
    scatter, noise, spread = groups.agg(
        F.sum((F.col("good") - F.col("n") * p) ** 2 / F.col("n")), F.sum(p * (1 - p)),
        F.sum(p * (1 - p) * (F.col("n") - 1))).first()
    between = max((scatter or 0.0) - (noise or 0.0), 0.0)
    low, high = PRIOR_WEIGHT
    return float(np.clip((spread or 0.0) / between - 1 if between else high, low, high))


def quality(docs: DataFrame, labels: DataFrame, site: str, path: str, row: str | None = None) -> DataFrame:
    """``(doc_id, evidence, site_share, path_share, quality, keep)`` for every document.

    ``site`` and ``path`` name columns of ``docs``; a path belongs to its site. ``labels`` has
    ``doc_id`` and ``quality`` (1 good, 0 not), of which at most ``SAMPLE_ROWS`` are learned from.
    A null site or path is a group of its own. Null, empty and blank texts count as text without
    words. A document's own evidence is left out of its site's and path's record. Each input row
    gives one row; ``row`` names a column of whole numbers that comes back with it, for tables
    whose ``doc_id`` does not tell rows apart.
    """
    ship_package(docs.sparkSession)
    keys = ["doc_id", *([row] if row else [])]
    text = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"),
                       F.coalesce(F.col(path).cast("string"), F.lit("")).alias("path"), F.col("text").cast("string").alias("text"), *keys[1:])

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([shape(t or "") for t in batch.column(3).to_pylist()]).reshape(-1, len(FEATURES))
            yield arrow_rows([*keys, "site", "path", *FEATURES],
                             [pa.int64()] * len(keys) + [pa.string(), pa.string()] + [pa.float64()] * len(FEATURES),
                             [batch.column(0), *batch.columns[4:], batch.column(1), batch.column(2), *found.T])

    shapes = stored(text.mapInArrow(scan, ", ".join([*(f"{k} long" for k in keys), "site string", "path string", *(f"{f} double" for f in FEATURES)])), "quality-shapes")
    known = shapes.join(F.broadcast(labelled_sample(labels, "quality")), "doc_id").select(*FEATURES, "label").collect()
    rows = np.array(known, dtype=np.float64).reshape(-1, len(FEATURES) + 1)
    *weights, intercept = fit(rows[:, :-1], rows[:, -1], ridge=0.1).tolist()
    log_odds = sum((F.col(f) * w for f, w in zip(FEATURES, weights, strict=True)), F.lit(intercept))
    scored = shapes.select(*keys, "site", "path", (1 / (1 + F.exp(-log_odds))).alias("evidence"))

    paths = stored(scored.groupBy("site", "path").agg(F.count("*").alias("n"), F.sum("evidence").alias("good")), "quality-paths")
    total, good = paths.agg(F.sum("n"), F.sum("good")).first()
    overall = min(max((good or 0.0) / (total or 1), 1e-6), 1 - 1e-6)
    sites = paths.groupBy("site").agg(F.sum("n").alias("site_n"), F.sum("good").alias("site_good"))
    site_weight = _prior_weight(sites.select(F.col("site_n").alias("n"), F.col("site_good").alias("good"), F.lit(overall).alias("prior")), "prior")
    site_share = (F.col("site_good") + site_weight * overall) / (F.col("site_n") + site_weight)
    record = stored(paths.join(sites, "site").withColumn("site_share", site_share), "quality-record")
    path_weight = _prior_weight(record, "site_share")

    own = F.col("evidence")
    others_site = (F.col("site_good") - own + site_weight * overall) / (F.col("site_n") - 1 + site_weight)
    others_path = (F.col("good") - own + path_weight * F.col("site_share")) / (F.col("n") - 1 + path_weight)
    limit = lambda x: F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), x))
    odds = lambda x: limit(x) / (1 - limit(x))
    posterior = odds(own) * odds(F.col("path_share")) / (overall / (1 - overall))
    return (scored.join(record, ["site", "path"])
            .withColumn("site_share", others_site).withColumn("path_share", others_path)
            .withColumn("quality", posterior / (1 + posterior))
            .select(*keys, "evidence", "site_share", "path_share", "quality", (F.col("quality") >= LEAST_QUALITY).alias("keep")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; its source is the site, the language section of the source the path."""
    return quality(load(spark, tables_dir, "documents"), load(spark, tables_dir, "labels"), site="source", path="lang")

"""Prepare a document table for language-model training, one written stage after another."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarewatch.llm.common import stored, with_row_keys
from rarewatch.llm.decontamination import contamination
from rarewatch.llm.line_dedup import dedup_lines
from rarewatch.llm.quality import quality
from rarewatch.llm.simhash import near_duplicates
from rarewatch.llm.unigram import encode_documents
from rarewatch.sources.tables import load


def _by_row(rows: DataFrame) -> DataFrame:
    """Rows with their key as ``doc_id``, for operators that judge every row by itself."""
    return rows.withColumn("doc_id", F.col("_row"))


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are more likely junk than text."""
    rows = with_row_keys(docs, "quality-input")
    judged = quality(rows, load(spark, tables_dir, "labels"), site="source", path="lang", row="_row")
    return rows.join(judged.where(~F.col("keep")).select("_row"), "_row", "left_anti").drop("_row")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Delete line runs that an earlier document already has; ``n_chars`` follows the text."""
    shorter = dedup_lines(docs)
    if "n_chars" in docs.columns:
        shorter = shorter.withColumn("n_chars", F.when(F.col("removed_lines") > 0, F.length("text").cast(docs.schema["n_chars"].dataType))
                                     .otherwise(F.col("n_chars")))
    return shorter.select(*(F.col(f"`{c}`") for c in docs.columns))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near copies keep one row: the first with the smallest ``doc_id``, or without one if none has it."""
    rows = with_row_keys(docs, "near-dedup-input")
    groups = near_duplicates(_by_row(rows), shingle=3, max_bits=3).select(F.col("doc_id").alias("_row"), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").cast("long").alias("doc_id"), "_row")
    first = groups.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id").agg(F.min(order).alias("first"))
    return rows.join(first.select("first._row"), "_row", "left_semi").drop("_row")


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    rows = with_row_keys(docs, "decontamination-input")
    judged = contamination(_by_row(rows), load(spark, tables_dir, "benchmark"))
    return rows.join(judged.where("contaminated").select(F.col("doc_id").alias("_row")), "_row", "left_anti").drop("_row")


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode what is left as SentencePiece ids."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("SentencePiece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder; each stage's result is written and read again."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return docs

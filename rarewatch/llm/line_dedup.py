"""Delete repeated runs of lines, found in a suffix array over line ids.

Every line is a symbol and every document a sequence of them. Prefix doubling sorts the suffixes of
all documents: ranks of runs of one line come first, then of 2, 3, 4, ... lines, each from the pair
of ranks of two shorter runs that cover it. Only suffixes that still share their rank with another
go on, which after the first step leaves the repeated lines alone. Suffixes of equal rank are an
interval of the suffix array whose longest common prefix has at least that many lines: a repeated
run. Its first occurrence stays; the lines of all later ones go if the run has enough characters in
all, or enough lines. Longer runs are covered by the overlapping intervals inside them, so sorting
may stop at the number of lines from which on every run counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarewatch.llm.common import arrow_rows, id_and_text, stored, text_batches, with_row_keys
from rarewatch.sources.tables import load

#: Repeated runs of this many lines go, however short the lines are.
RUN_LINES = 4
#: Shorter runs, single lines included, go if their lines have this many characters together.
LINE_CHARS = 40
#: The order in which occurrences are compared.
PLACE = ["doc_id", "row", "at"]


def _lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, row, at, line, begin, end)``: every line that isn't blank, by its position among these and a 128-bit hash.

    ``begin`` and ``end`` count the characters of such lines up to its start and its end. Rows
    without a ``doc_id`` get the largest one, so that they come last.
    """
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in text_batches(batches):
            rows = []
            for key, text in zip(keys, texts, strict=True):
                end = 0
                for at, line in enumerate(filter(str.strip, text.split("\n"))):
                    begin, end = end, end + len(line)
                    rows.append((*key.values(), at, xxhash.xxh3_128_digest(line.encode()), begin, end))
            if rows:
                yield arrow_rows([*PLACE, "line", "begin", "end"], [pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.int32(), pa.int32()],
                                 list(zip(*rows, strict=True)))

    key = F.struct(F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("doc_id"), F.col("_row").alias("row"))
    return id_and_text(docs, "_row").select(key, "text").mapInArrow(scan, "doc_id long, row long, at int, line binary, begin int, end int")


def _ranked(suffixes: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Replace ``keys`` by ``rank``, their place in sorted order, and add the run's first occurrence.

    Suffixes whose keys no other has are left out. Ranks increase with the keys but have gaps.
    """
    repeated = (suffixes.groupBy(*keys).agg(F.count("*").alias("n"), F.min(F.struct(*PLACE)).alias("first"))
                .where("n > 1").drop("n"))
    ranks = stored(repeated.repartitionByRange(*keys).sortWithinPartitions(*keys)
                   .withColumn("rank", F.monotonically_increasing_id()), f"{name}-ranks")
    return stored(suffixes.join(ranks, keys).drop(*keys), f"{name}-suffixes")


def repeated_lines(docs: DataFrame, run_lines: int = RUN_LINES, line_chars: int = LINE_CHARS) -> DataFrame:
    """``(row, lines)``: positions, among lines that aren't blank, of later copies of repeated runs.

    ``docs`` has a unique ``_row`` besides ``doc_id`` and ``text``.
    """
    later = F.struct(*PLACE) > F.col("first")
    ranked = {1: _ranked(_lines(docs), ["line"], "lines-1")}
    for length in range(2, run_lines + 1):
        part = 1 << (length - 1).bit_length() - 1  # the longest power of two that is shorter; two of them cover the run
        left = ranked[part].select(*PLACE, F.col("rank").alias("left"), "begin")
        right = ranked[part].select("row", (F.col("at") - (length - part)).alias("at"), F.col("rank").alias("right"), "end")
        ranked[length] = _ranked(left.join(right, ["row", "at"]), ["left", "right"], f"lines-{length}")
    found = None
    for length, runs in ranked.items():
        counts = F.lit(length == run_lines > 1) | (F.col("end") - F.col("begin") >= line_chars)
        lines = runs.where(later & counts).select("row", F.explode(F.sequence(F.col("at"), F.col("at") + length - 1)).alias("at"))
        found = lines if found is None else found.union(lines)
    return found.groupBy("row").agg(F.array_sort(F.collect_set("at")).alias("lines"))


def _without_lines(texts: pd.Series, drops: pd.Series) -> pd.Series:
    """Texts without the lines at the given positions among those that aren't blank."""
    def kept(text: str, drop: Iterable[int]) -> str:
        gone, at, out = set(drop), -1, []
        for line in text.split("\n"):
            at += bool(line.strip())
            if not line.strip() or at not in gone:
                out.append(line)
        return "\n".join(out)

    return pd.Series([t if t is None or d is None else kept(t, d) for t, d in zip(texts, drops, strict=True)], dtype=object)


def dedup_lines(docs: DataFrame, run_lines: int = RUN_LINES, line_chars: int = LINE_CHARS) -> DataFrame:
    """``docs`` with later copies of repeated line runs deleted from ``text``, and ``removed_lines``.

    Occurrences are ordered by ``doc_id`` and position. A run counts if it has ``run_lines`` lines
    (two or more), or if its lines have ``line_chars`` characters together. Blank lines are skipped in
    comparing and always stay. No document is dropped: one whose lines were all copies keeps an
    empty or blank text. Null texts stay null. Every row is a document of its own: rows that share a
    ``doc_id`` are compared in the order they are read, and rows without one after all others.
    """
    rows = with_row_keys(docs, "lines-input")
    drops = repeated_lines(rows, run_lines, line_chars)
    joined = rows.join(drops.select(F.col("row").alias("_row"), F.col("lines").alias("_lines")), "_row", "left")
    text = F.when(F.col("_lines").isNull(), F.col("text")).otherwise(F.pandas_udf(_without_lines, "string")("text", "_lines"))
    kept = {c: text.alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns}
    return joined.select(*kept.values(), F.coalesce(F.size("_lines"), F.lit(0)).alias("removed_lines"))


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without lines that an earlier document, or an earlier part of it, already has."""
    return dedup_lines(load(spark, tables_dir, "documents").select("doc_id", "text"))

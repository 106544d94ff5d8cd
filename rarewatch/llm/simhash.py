"""Near-duplicate documents by SimHash fingerprints, linked through multi-index hashing.

A document's fingerprint has a bit for each position that is set in over half of its shingles'
64-bit hashes. Distinct fingerprints are linked when they differ in at most ``max_bits`` bits:

* Fingerprints are cut into segments. Two that differ in few bits must, in one segment at least,
  differ in no more than the bits divided by the segments. So every fingerprint's segment values
  are stored in a table and a small Hamming ball around each value is looked up there; complete
  distances are verified on what is found.
* Exact copies share a fingerprint and count once. Fingerprints one bit apart are linked first
  through the value that both give with that bit cleared, which is linear in their number. Dense
  groups then are one component already, and only candidates from different components are compared.

Components come from label propagation on the links, distributed and checkpointed in every step.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarewatch.llm.common import arrow_rows, id_and_text, stored, text_batches
from rarewatch.llm.graph import components
from rarewatch.sources.tables import load

SEED = 42
WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
#: Shingle hashes whose bits are counted at a time.
SLICE = 1 << 16


def fingerprint(text: str, shingle: int) -> int:
    """The SimHash of a text; zero without words, and from the whole sequence with fewer than ``shingle`` words."""
    words = WORDS.findall(text.translate(LOWER))
    if not words:
        return 0
    joined = " ".join(words).encode()
    ends = np.flatnonzero(np.frombuffer(joined + b" ", dtype=np.uint8) == 0x20).tolist()
    starts = [0, *(e + 1 for e in ends[:-1])]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends[min(shingle, len(words)) - 1:])],
                      dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for first in range(0, len(hashes), SLICE):
        part = hashes[first:first + SLICE].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return sum(1 << b for b in np.flatnonzero(2 * counts > len(hashes)).tolist())


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``(doc_id, bits)`` per input row; ``bits`` holds the fingerprint as a signed 64-bit integer."""
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in text_batches(batches):
            found = np.array([fingerprint(t, shingle) for t in texts], dtype=np.uint64).view(np.int64)
            yield arrow_rows(["doc_id", "bits"], [pa.int64()] * 2, [doc_ids, found])

    return id_and_text(docs).mapInArrow(scan, "doc_id long, bits long")


def _balls(width: int, radius: int) -> list[int]:
    """Bit patterns of ``width`` bits with at most ``radius`` ones."""
    found = {0}
    for _ in range(radius):
        found |= {x | 1 << b for x in found for b in range(width)}
    return sorted(found)


def neighbours(points: DataFrame, max_bits: int, segments: int = 2) -> DataFrame:
    """Pairs ``(a, b)`` of fingerprints from different components of ``points(bits, component)`` within ``max_bits``."""
    width = 64 // segments
    parts = F.array(*(
        F.struct(F.lit(k).alias("segment"),
                 F.shiftrightunsigned("bits", k * width).bitwiseAND((1 << width) - 1).alias("value"))
        for k in range(segments)))
    table = points.select("bits", "component", F.inline(parts))
    balls = F.array(*(F.lit(x).cast("long") for x in _balls(width, max_bits // segments)))
    probes = (table.select("segment", F.col("bits").alias("a"), F.col("component").alias("component_a"),
                           F.explode(F.transform(balls, lambda x: F.col("value").bitwiseXOR(x))).alias("value")))
    return (probes.join(table, ["segment", "value"])
            .where("component_a < component")
            .where(F.bit_count(F.col("a").bitwiseXOR(F.col("bits"))) <= max_bits)
            .select("a", F.col("bits").alias("b")))


def link_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """``(bits, component)``: the component of every distinct fingerprint, named by its smallest member."""
    if max_bits < 1:
        return distinct.select("bits", F.col("bits").alias("component"))
    cleared = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda b: F.struct(
        b.alias("bit"), F.col("bits").bitwiseAND(F.bitwise_not(F.call_function("shiftleft", F.lit(1).cast("long"), b))).alias("rest")))
    # Two fingerprints at most give the same value with the same bit cleared.
    one_apart = (distinct.select("bits", F.inline(cleared)).groupBy("bit", "rest")
                 .agg(F.min("bits").alias("a"), F.max("bits").alias("b")).where("a < b").select("a", "b"))
    close = stored(components(distinct.select("bits"), one_apart, "bits"), "simhash-close")
    if max_bits == 1:
        return close
    far = neighbours(close, max_bits)
    merged = far.join(close.select(F.col("bits").alias("a"), F.col("component").alias("x")), "a").join(
        close.select(F.col("bits").alias("b"), F.col("component").alias("y")), "b").select(
        F.col("x").alias("a"), F.col("y").alias("b")).distinct()
    groups = components(close.select(F.col("component").alias("bits")).distinct(), merged, "bits")
    return close.withColumnRenamed("component", "close").join(
        groups.select(F.col("bits").alias("close"), "component"), "close").select("bits", "component")


def near_duplicates(docs: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """Fingerprint and component of every document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked; ``component_id``
    is the smallest ``doc_id`` reachable through links. Null, empty and blank texts have
    fingerprint zero and are linked like any other. Each input row gives one row.
    """
    prints = stored(fingerprints(docs, shingle), "simhash-fingerprints")
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    # Every fingerprint becomes many rows when neighbours are looked up, so these few bytes are dealt out to all tasks.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    linked = stored(link_fingerprints(stored(distinct.select("bits").repartition(tasks, "bits"), "simhash-distinct"), max_bits),
                    "simhash-components")
    names = (linked.join(distinct, "bits").groupBy("component").agg(F.min("first_id").alias("component_id")))
    of_print = linked.join(names, "component").select("bits", "component_id")
    return prints.join(of_print, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are near copies of each other: three-word shingles, at most three differing bits."""
    return near_duplicates(load(spark, tables_dir, "documents"), shingle=3, max_bits=3)

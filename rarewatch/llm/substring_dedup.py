"""Remove long byte strings that occur more than once, with a growing family of suffix indexes.

Sorting every suffix of a corpus is out of reach, so the suffix arrays are sparse. A string of
``length`` bytes is assigned to its anchor: the run of ``GRAM`` bytes in it with the smallest hash.
Equal strings have equal anchors at equal offsets, so it is enough to index the suffixes that begin
at anchors, about one in seventy. The starts of all strings with one anchor are neighbours, a *cell*.

The index is a logarithmic family. Documents arrive in batches; each batch's anchored suffixes
become a sorted run, level 0, and levels of one size merge into the next, so an entry is rewritten
only as often as the number of batches can be halved. A merge scan over the levels finds the
anchors that occur more than once. Only cells of these can hold repeated strings:

* if the whole stretch that a cell's strings cover occurs twice, all of them do;
* otherwise the cell is cut into ranges of starts, at fixed distances from the anchor. A range whose
  strings share bytes that occur once has no repeated string; the rest are judged string by string.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarewatch.llm.common import arrow_rows, id_and_text, stored, text_batches, with_row_keys
from rarewatch.sources.tables import load

#: Bytes of an anchor (a power of two).
GRAM = 64
#: Starts in a range when an undecided cell is cut, and when an undecided range is.
RANGES = (12, 1)
#: Bytes of a text that are searched for anchors at a time.
SLICE = 1 << 20
#: Parts in which a table is added to the index.
BATCHES = 4
#: ``n`` starts from ``first`` on, the distance from ``first`` to the anchor, the hash of what all
#: strings of the range share, and the digest of all that they cover.
RANGE = "doc_id long, first int, n int, anchor int, core long, hull binary"
RANGE_TYPES = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.binary()]


def gram_hashes(raw: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``GRAM`` bytes from every position on."""
    hashes, width = (raw.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15), 1
    while width < GRAM:
        left = hashes[:-width]
        hashes = (left ^ (left >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9) + hashes[width:]
        width *= 2
    return hashes ^ (hashes >> np.uint64(29))


def cells(text: bytes, length: int) -> Iterator[tuple[int, int, int, int]]:
    """``(first, n, anchor, gram hash)`` of the cells of all strings of ``length`` bytes in ``text``."""
    span = length - GRAM + 1
    low_bits = np.uint64((1 << 21) - 1)
    for begin in range(0, len(text) - length + 1, SLICE):
        hashes = gram_hashes(np.frombuffer(text[begin:begin + SLICE + length - 1], dtype=np.uint8))
        # The position in the low bits makes the first of equal anchors the smallest.
        least, width = hashes & ~low_bits | np.arange(len(hashes), dtype=np.uint64), 1
        while 2 * width <= span:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < span:
            least = np.minimum(least[:width - span], least[span - width:])
        firsts = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
        at = (least[firsts] & low_bits).astype(np.int64)
        yield from zip((firsts + begin).tolist(), np.diff(firsts, append=len(least)).tolist(), (at - firsts).tolist(),
                       hashes[at].view(np.int64).tolist(), strict=True)


def _digest(text: bytes) -> bytes:
    return hashlib.blake2b(text, digest_size=16).digest()


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return arrow_rows(["doc_id", "first", "n", "anchor", "core", "hull"], RANGE_TYPES, list(zip(*rows, strict=True)))


def anchored_suffixes(docs: DataFrame, length: int) -> DataFrame:
    """The cells of every document; what a cell's strings share is at least the anchor."""
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in text_batches(batches, rows=64):
            rows = []
            for doc_id, text in zip(doc_ids, texts, strict=True):
                raw = text.encode()
                rows += [(doc_id, first, n, anchor, gram, _digest(raw[first:first + n - 1 + length]))
                         for first, n, anchor, gram in cells(raw, length)]
            if rows:
                yield _batch(rows)

    return docs.mapInArrow(scan, RANGE)


class SuffixIndex:
    """Sorted runs of suffix keys with their numbers of occurrences; no two runs are of one level."""

    def __init__(self) -> None:
        self.levels: dict[int, DataFrame] = {}

    def add(self, keys: DataFrame) -> None:
        """Add a batch of ``core`` values; levels of one size merge until each size is there once."""
        run, level = keys.groupBy("core").agg(F.count("*").alias("n")), 0
        while level in self.levels:
            run = self.levels.pop(level).unionByName(run).groupBy("core").agg(F.sum("n").alias("n"))
            level += 1
        self.levels[level] = stored(run.sortWithinPartitions("core"), f"suffixes-{level}")

    def repeated(self) -> DataFrame:
        """Keys that occur more than once over all levels."""
        runs = functools.reduce(DataFrame.unionByName, self.levels.values())
        return runs.groupBy("core").agg(F.sum("n").alias("n")).where("n > 1").select("core")


def _cut(docs: DataFrame, ranges: DataFrame, starts: int, length: int) -> DataFrame:
    """Cut ranges into ones of at most ``starts`` starts, at multiples of that distance from the anchor."""
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                doc_id, text, own = batch.slice(at, 1).to_pylist()[0].values()
                raw, rows = text.encode(), []
                for r in own:
                    place = r["first"] + r["anchor"]
                    for k in range((r["anchor"] - r["n"] + 1) // starts, r["anchor"] // starts + 1):
                        # Starts that lie k * starts to (k + 1) * starts - 1 before the anchor, as far as the range has them.
                        first = max(r["first"], place - (k + 1) * starts + 1)
                        last = min(r["first"] + r["n"] - 1, place - k * starts)
                        core = _digest(k.to_bytes(4, "little") + raw[place - k * starts:place - (k + 1) * starts + 1 + length])
                        rows.append((doc_id, first, last - first + 1, place - first, int.from_bytes(core[:8], "little", signed=True),
                                     _digest(raw[first:last + length])))
                if rows:
                    yield _batch(rows)

    by_doc = ranges.groupBy("doc_id").agg(F.collect_list(F.struct("first", "n", "anchor")).alias("ranges"))
    return docs.join(by_doc, "doc_id").select("doc_id", "text", "ranges").mapInArrow(scan, RANGE)


def repeated_starts(docs: DataFrame, length: int, batches: int = BATCHES) -> DataFrame:
    """``(doc_id, first, n)``: ranges of starts of strings of ``length`` bytes that also start elsewhere."""
    ranges = stored(anchored_suffixes(docs, length), "anchored-suffixes")
    index = SuffixIndex()
    for batch in range(batches):  # every document is in one of the batches
        index.add(ranges.where(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch).select("core"))
    shared = index.repeated()
    found = None
    for starts in (*RANGES, 0):
        candidates = ranges.join(shared, "core")
        hulls = candidates.groupBy("core", "hull", "n", "anchor").agg(
            F.count("*").alias("copies"), F.min(F.struct("doc_id", "first")).alias("one"))
        hulls = stored(hulls, "covered-stretches")
        whole = stored(candidates.join(hulls.where("copies > 1").select("hull", "n", "anchor"), ["hull", "n", "anchor"])
                       .select("doc_id", "first", "n"), "repeated-ranges")
        found = whole if found is None else found.unionByName(whole)
        if not starts:
            break
        # Undecided stretches are compared with one copy of each other stretch around the same anchor.
        several = hulls.groupBy("core").agg(F.count("*").alias("kinds")).where("kinds > 1").select("core")
        undecided = hulls.join(several, "core").select("one.doc_id", "one.first", "n", "anchor")
        ranges = stored(_cut(docs, undecided, starts, length), f"ranges-{starts}")
        shared = ranges.groupBy("core").agg(F.count("*").alias("copies")).where("copies > 1").select("core")
    return found


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Per document the bytes left after removing every string of ``length`` bytes that also starts elsewhere.

    Returns ``(doc_id, n_bytes, kept, removed)``: the UTF-8 length, the remaining bytes and the
    maximal removed runs as ``(first, end)``. All copies go, the first included; strings never reach
    over documents, and are judged on the input. Null and empty texts have no bytes. Every row is a
    document of its own, also if it shares its ``doc_id`` or has none.
    """
    rows = with_row_keys(id_and_text(docs), "repeats-input")
    starts = repeated_starts(rows.select(F.col("_row").alias("doc_id"), "text"), length)
    by_row = starts.groupBy(F.col("doc_id").alias("_row")).agg(F.collect_list(F.struct("first", "n")).alias("ranges"))
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("kept", pa.binary()),
                        ("removed", pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())])))])

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                doc_id, text, ranges = batch.slice(at, 1).to_pylist()[0].values()
                raw, runs, kept, reached = (text or "").encode(), [], [], 0
                for first, end in sorted((r["first"], r["first"] + r["n"] - 1 + length) for r in ranges or []):
                    if runs and first <= runs[-1]["end"]:
                        runs[-1]["end"] = max(end, runs[-1]["end"])
                    else:
                        runs.append({"first": first, "end": end})
                for run in runs:
                    kept.append(raw[reached:run["first"]])
                    reached = run["end"]
                row = {"doc_id": doc_id, "n_bytes": len(raw), "kept": b"".join(kept) + raw[reached:], "removed": runs}
                yield pa.RecordBatch.from_pylist([row], schema=schema)

    return rows.join(by_row, "_row", "left").select("doc_id", "text", "ranges").mapInArrow(
        scan, "doc_id long, n_bytes long, kept binary, removed array<struct<first: long, end: long>>")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document consists of 200-byte strings that the corpus has more than once."""
    return remove_repeats(load(spark, tables_dir, "documents"), length=200).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))

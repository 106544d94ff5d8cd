"""Find benchmark passages in documents with a prefix-filtered join over word shingles.

Benchmark items are cut into windows of ``window`` words (a shorter item is one window). A window
can only occur where all its shingles do, so one shingle, its rarest in the corpus, is enough to
look for: the join's necessary prefix. Where a document has that shingle, the window's place is
fixed by the shingle's position in it; the window must fit into the document, and its words are
then compared exactly.

The benchmark is a stated query set. Spark cuts it into distinct windows and deals these into blocks
of about ``BLOCK_WINDOWS``, each sent to all executors in turn, so what is broadcast has a fixed
bound, and a larger benchmark or a very long item means more passes, not more memory.
"""

from __future__ import annotations

import functools
import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarewatch.llm.common import ROWS_PER_BATCH, arrow_rows, id_and_text, stored, text_batches
from rarewatch.sources.tables import load

#: Windows that one pass over the documents looks for (about 100 MB of words at most).
BLOCK_WINDOWS = 200_000
#: Words in the shingles that windows are looked up by.
SHINGLE = 3
#: Text is hashed in pieces of about this many bytes.
PIECE = 1 << 20
#: Lower-case A-Z and turn every other ASCII character but digits and letters into a space.
WORD_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20
                   for b in range(256))


def words_of(text: str) -> list[bytes]:
    """The lower-cased words of a text as UTF-8."""
    return text.encode().translate(WORD_BYTES).split()


#: A random factor per byte (none for the space) and per place in a word; places beyond the last share one.
BYTE_FACTORS, PLACE_FACTORS = np.random.default_rng(7).integers(1, 1 << 63, (2, 256), dtype=np.uint64)
BYTE_FACTORS[0x20] = 0


class Words:
    """The words of a text by their places in it, each with a 64-bit hash; equal words have equal hashes."""

    def __init__(self, text: str):
        self.data = text.encode().translate(WORD_BYTES)
        starts, ends, hashes, first = [], [], [], 0
        while first < len(self.data):
            last = self.data.find(b" ", first + PIECE)
            last = len(self.data) if last < 0 else last
            part = np.frombuffer(self.data, dtype=np.uint8, count=last - first, offset=first)
            inside = np.zeros(len(part) + 2, dtype=bool)
            np.not_equal(part, 0x20, out=inside[1:-1])
            edges = np.flatnonzero(inside[1:] != inside[:-1])
            if len(edges):
                own = edges[::2]
                places = np.arange(own[0], len(part)) - np.repeat(own, np.diff(own, append=len(part)))
                values = BYTE_FACTORS[part[own[0]:]] * PLACE_FACTORS[np.minimum(places, 255)]
                starts.append(own + first)
                ends.append(edges[1::2] + first)
                hashes.append(np.add.reduceat(values, own - own[0]))
            first = last
        empty = [np.zeros(0, dtype=np.int64)]
        self.starts, self.ends = np.concatenate(starts or empty), np.concatenate(ends or empty)
        self.hashes = np.concatenate(hashes or empty).astype(np.uint64, copy=False)

    def __len__(self) -> int:
        return len(self.starts)

    def run(self, first: int, count: int) -> tuple[bytes, ...]:
        """The words from ``first`` on."""
        places = slice(first, first + count)
        return tuple(self.data[a:b] for a, b in zip(self.starts[places].tolist(), self.ends[places].tolist(), strict=True))


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash for each run of ``size`` words, from the hashes of the words."""
    n = max(0, len(hashes) - size + 1)
    out = np.full(n, size, dtype=np.uint64)
    for k in range(size):
        out = (out ^ hashes[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


class Windows:
    """A block of benchmark windows with the items that hold them, looked up by their rarest shingle."""

    def __init__(self, held: list[tuple[str, list[str]]]):
        texts = [Words(window) for window, _ in held]
        self.windows = [w.run(0, len(w)) for w in texts]
        self.items = [sorted(items) for _, items in held]
        self.shingles = [shingle_hashes(w.hashes, min(SHINGLE, len(w))).tolist() for w in texts]
        self.sizes = sorted({min(SHINGLE, len(w)) for w in texts})
        self.set_keys({h for s in self.shingles for h in s})

    def set_keys(self, keys: Iterable[int]) -> None:
        self.keys = np.array(sorted(keys), dtype=np.uint64)
        self.some = np.zeros(1 << 16, dtype=bool)  # a first look at 16 bits of a hash rules most out
        self.some[self.keys & np.uint64(0xFFFF)] = True

    def order(self, counts: dict[int, int]) -> None:
        """Choose each window's prefix: its shingle with the smallest corpus count."""
        by_prefix = defaultdict(list)
        for k, shingles in enumerate(self.shingles):
            _, at = min((counts.get(h, 0), at) for at, h in enumerate(shingles))
            by_prefix[shingles[at]].append((k, at))
        self.by_prefix = dict(by_prefix)
        self.set_keys(by_prefix)

    def found(self, hashes: np.ndarray) -> np.ndarray:
        """Positions in ``hashes`` that hold one of the block's keys."""
        maybe = np.flatnonzero(self.some[hashes & np.uint64(0xFFFF)])
        if not len(maybe):
            return maybe
        at = np.minimum(np.searchsorted(self.keys, hashes[maybe]), len(self.keys) - 1)
        return maybe[self.keys[at] == hashes[maybe]]

    def occurrences(self, words: Words) -> Iterator[tuple[int, int]]:
        """``(window, first word)`` of every place where a window occurs in ``words``."""
        for size in self.sizes:
            hashes = shingle_hashes(words.hashes, size)
            for position in self.found(hashes).tolist():
                for k, at in self.by_prefix[int(hashes[position])]:
                    window, first = self.windows[k], position - at
                    if 0 <= first <= len(words) - len(window) and words.run(first, len(window)) == window:
                        yield k, first


def _corpus_counts(docs: DataFrame, block: Windows) -> dict[int, int]:
    """How often each of the block's shingles occurs in all documents (bounded by the block's size)."""
    keys = docs.sparkSession.sparkContext.broadcast(block)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = keys.value
        total = np.zeros(len(block.keys), dtype=np.int64)
        for _, texts in text_batches(batches):
            for text in texts:
                words = Words(text)
                for size in block.sizes:
                    hashes = shingle_hashes(words.hashes, size)
                    total += np.bincount(np.searchsorted(block.keys, hashes[block.found(hashes)]), minlength=len(total))
        some = np.flatnonzero(total)
        yield arrow_rows(["shingle", "n"], [pa.int64()] * 2, [block.keys[some].view(np.int64), total[some]])

    rows = docs.mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n")).collect()
    return {h % (1 << 64): n for h, n in rows}


def _hits(docs: DataFrame, block: Windows) -> DataFrame:
    """Per document: words, the runs of words inside occurring windows, and the items these belong to."""
    sent = docs.sparkSession.sparkContext.broadcast(block)
    schema = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("n_words", pa.int64()), ("starts", pa.list_(pa.int64())),
                        ("ends", pa.list_(pa.int64())), ("items", pa.list_(pa.string()))])

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = sent.value
        for doc_ids, texts in text_batches(batches):
            rows = []
            for doc_id, text in zip(doc_ids, texts, strict=True):
                words = Words(text)
                items: set[str] = set()
                edges = np.zeros(len(words) + 1, dtype=np.int64)
                for k, first in block.occurrences(words):
                    items.update(block.items[k])
                    edges[first] += 1
                    edges[first + len(block.windows[k])] -= 1
                hit = np.diff(np.concatenate(([0], np.cumsum(edges) > 0)).astype(np.int8))
                text_hash = xxhash.xxh64_intdigest(text.encode()) - (1 << 63)
                rows.append({"doc_id": doc_id, "text_hash": text_hash, "n_words": len(words), "starts": np.flatnonzero(hit == 1),
                             "ends": np.flatnonzero(hit == -1), "items": sorted(items)})
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return docs.mapInArrow(scan, "doc_id long, text_hash long, n_words long, starts array<long>, ends array<long>, "
                                 "items array<string>")


def _window_blocks(benchmark: DataFrame, window: int) -> Iterator[list[tuple[str, list[str]]]]:
    """The distinct windows of all items, each with the ids of its items, in blocks of about ``BLOCK_WINDOWS``."""
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words = words_of(text)
                starts = range(max(1, len(words) - window + 1) if words else 0)
                for first in range(0, len(starts), ROWS_PER_BATCH):
                    found = [b" ".join(words[k:k + window]).decode() for k in starts[first:first + ROWS_PER_BATCH]]
                    yield arrow_rows(["item_id", "window"], [pa.string()] * 2, [[item] * len(found), found])

    rows = benchmark.where("text is not null").select(F.col("item_id").cast("string").alias("item_id"), "text")
    held = stored(rows.mapInArrow(cut, "item_id string, window string").groupBy("window").agg(
        F.collect_set("item_id").alias("items")), "benchmark-windows")
    blocks = -(-held.count() // BLOCK_WINDOWS)
    for block in range(blocks):
        yield [(r.window, r["items"]) for r in held.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block).collect()]


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """Per document: ``n_words``, ``hits`` (``(first, end)`` runs of words inside benchmark windows) and ``items``.

    Null and empty texts have no words and no hits; so have all documents if the benchmark is
    empty. Items without words never occur. Words that an item without an id covers are hit, but no item is named.
    """
    docs = id_and_text(docs)
    parts = []
    for held in _window_blocks(benchmark, window):
        block = Windows(held)
        block.order(_corpus_counts(docs, block))
        parts.append(_hits(docs, block))
    if len(parts) > 1:
        found = functools.reduce(DataFrame.union, (stored(p, "benchmark-hits") for p in parts))
        # A row of the documents came back once from each block; equal rows come back together.
        found = (found.groupBy("doc_id", "text_hash", "n_words").agg(
            F.flatten(F.collect_list("starts")).alias("starts"), F.flatten(F.collect_list("ends")).alias("ends"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"), F.count("*").alias("n"))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.floor(F.col("n") / len(parts))))))
    else:
        found = parts[0] if parts else _hits(docs, Windows([]))
    return found.select("doc_id", "n_words", F.array_sort(F.arrays_zip("starts", "ends")).alias("hits"), "items")


def _words_hit(hits: list[dict]) -> int:
    """Words covered by runs that are sorted by their start and may overlap."""
    total = reached = 0
    for run in hits:
        total += max(0, run["ends"] - max(reached, run["starts"]))
        reached = max(reached, run["ends"])
    return total


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13, share: int = 20) -> DataFrame:
    """Judge every document: contaminated if at least one in ``share`` of its words lies in benchmark windows."""
    def report(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            hit = [_words_hit(r["hits"]) for r in rows]
            digest = [hashlib.sha256(",".join(r["items"]).encode()).hexdigest() for r in rows]
            yield arrow_rows(["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"],
                             [pa.int64()] * 4 + [pa.string(), pa.bool_()],
                             [[r["doc_id"] for r in rows], [r["n_words"] for r in rows], hit,
                              [len(r["items"]) for r in rows], digest,
                              [h > 0 and share * h >= r["n_words"] for h, r in zip(hit, rows, strict=True)]])

    return benchmark_hits(docs, benchmark, window).mapInArrow(
        report, "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean")


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents contain passages of the benchmark, in windows of 13 words."""
    return contamination(load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark"))

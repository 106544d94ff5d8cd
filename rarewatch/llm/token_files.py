"""Store tokenised documents compactly: frequency-ranked ids in byte-aligned variable-length coding.

Documents are tokenised in ascending ``doc_id`` order and packed into blocks of about a million
ids. In each block ids are replaced by their frequency rank, so common tokens take one byte. Two
bits per id in a separate control stream say how many data bytes (1 to 4) the id takes; a decoder
looks the lengths of four ids up per control byte and gathers the data bytes with numpy.

A block is one row of a Parquet table written by Spark, so a lost task is simply written again:
``part`` (position among the id ranges), ``first`` (ids before the block in its range),
``doc_ids``, ``lengths`` (ids per document), ``id_of_rank``, ``control`` and ``data``.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarewatch.llm.byte_tokens import text_encoder
from rarewatch.llm.common import arrow_rows, id_and_text, stored, text_batches
from rarewatch.sources.tables import load

#: Ids gathered before a block is closed; a single longer document makes a longer block.
BLOCK_IDS = 1 << 20
BLOCKS = ("part int, first long, doc_ids array<long>, lengths array<long>, id_of_rank binary, control binary, "
          "data binary")
#: Vocabularies up to this size are counted in a table, without sorting the ids.
COUNTED_IDS = 1 << 22
#: Data bytes of the four ids that each control byte describes.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + 1


def pack(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """``(id_of_rank, control, data)`` of an array of unsigned 32-bit ids."""
    if int(ids.max(initial=0)) < COUNTED_IDS:
        counts = np.bincount(ids)
        values = np.flatnonzero(counts)
        own = ids
        counts = counts[values]
    else:
        values, own, counts = np.unique(ids, return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    rank = np.empty(int(own.max(initial=0)) + 1, dtype="<u4")
    rank[values[order] if own is ids else order] = np.arange(len(order), dtype="<u4")
    ranks = rank[own]
    extra = ((ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)).astype(np.uint8)
    codes = np.zeros(-(-len(ids) // 4) * 4, dtype=np.uint8)
    codes[: len(ids)] = extra
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], dtype=np.uint8)).sum(axis=1, dtype=np.uint8)
    used = np.arange(4, dtype=np.uint8) <= extra[:, None]
    return values[order].astype("<u4").tobytes(), control.tobytes(), ranks.view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpack(id_of_rank: bytes, control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` ids that ``pack`` stored."""
    lengths = LENGTHS[np.frombuffer(control, dtype=np.uint8)].ravel()[:count]
    ends = np.cumsum(lengths, dtype=np.int64)
    raw = np.frombuffer(data + b"\0\0\0", dtype=np.uint8)
    ranks = raw[ends - lengths].astype(np.uint32)
    for byte in range(1, int(lengths.max(initial=1))):
        longer = np.flatnonzero(lengths > byte)
        ranks[longer] |= raw[ends[longer] - lengths[longer] + byte].astype(np.uint32) << np.uint32(8 * byte)
    return np.frombuffer(id_of_rank, dtype="<u4")[ranks]


def write_token_blocks(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Tokenise every whole text, append ``end_id`` and store the ids in ascending ``doc_id`` order.

    Returns the stored blocks. A null or empty text gives just the end id; a null ``doc_id`` sorts
    first; rows that repeat a ``doc_id`` are all kept; an empty table gives no blocks.
    """
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = text_encoder(tokenizer), TaskContext.get().partitionId()
        end = np.array([end_id], dtype="<u4")
        ids: list[np.ndarray] = []
        names: list = []
        lengths: list[int] = []
        first = held = 0

        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict(zip(
                ("part", "first", "doc_ids", "lengths", "id_of_rank", "control", "data"),
                (part, first, names, lengths, *pack(np.concatenate(ids))), strict=True))], schema=schema)

        for doc_ids, texts in text_batches(batches):
            for doc_id, found in zip(doc_ids, encoder.encode(texts), strict=True):
                ids += [found, end]
                names.append(doc_id)
                lengths.append(len(found) + 1)
                held += len(found) + 1
                if held >= BLOCK_IDS:
                    yield block()
                    first += held
                    held, ids, names, lengths = 0, [], [], []
        if names:
            yield block()

    schema = pa.schema([("part", pa.int32()), ("first", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                        ("lengths", pa.list_(pa.int64())), ("id_of_rank", pa.binary()), ("control", pa.binary()),
                        ("data", pa.binary())])
    ordered = id_and_text(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return stored(ordered.mapInArrow(encode, BLOCKS), "token-blocks")


def read_token_blocks(blocks: DataFrame) -> DataFrame:
    """Decode stored blocks: per document its position in the whole id sequence, length and checksum.

    ``start`` counts the ids of all documents before it. Only one total per id range passes
    through the driver.
    """
    totals = (blocks.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)))
              .orderBy("part").collect())
    before, running = {}, 0
    for part, total in totals:
        before[part] = running
        running += total

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = batch.slice(row, 1).to_pylist()[0]
                lengths = np.array(block["lengths"], dtype=np.int64)
                ids = unpack(block["id_of_rank"], block["control"], block["data"], int(lengths.sum()))
                ends = np.cumsum(lengths)
                crc = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(ends - lengths, ends, strict=True)]
                yield arrow_rows(["doc_id", "start", "n_tokens", "ids_crc32"], [pa.int64()] * 4,
                                 [block["doc_ids"], ends - lengths + before[block["part"]] + block["first"], lengths, crc])

    return blocks.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids to compact files and index what the files hold."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_token_blocks(write_token_blocks(load(spark, tables_dir, "documents"), path, end_id=2))

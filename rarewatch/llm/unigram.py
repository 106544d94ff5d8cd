"""SentencePiece encoding and decoding: the most probable segmentation of a text into pieces.

A text gets a marker in front and one for every space. Pieces with log scores are kept in a
double-array trie over UTF-8 bytes; Viterbi's algorithm finds the segmentation with the highest
total score. Characters that no piece covers fall back to one piece per byte. Decoding joins pieces
and bytes, turns markers into spaces and drops the first, so every text comes back unchanged.
"""

from __future__ import annotations

import functools
import os
import re
import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rarewatch.llm.common import id_and_text, text_batches
from rarewatch.sources.tables import load

MARKER = "\N{LOWER ONE EIGHTH BLOCK}".encode()
#: Begins a marker that the text itself holds, in place of its first byte; no piece has this byte.
LITERAL = b"\xff"
#: Markers followed by other characters: no piece reaches from one such unit into the next.
UNITS = re.compile(" +[^ ]*")
#: What a character's fallback to bytes costs more than the least probable piece.
BYTE_COST = 10.0
UNREACHED = float("-inf")
#: Distinct units that one task remembers before it starts afresh.
MAX_UNITS = 250_000


class DoubleArrayTrie:
    """Pieces in two arrays: the child of node ``s`` by byte ``c`` is ``t = base[s] + c`` if ``check[t] == s``."""

    def __init__(self, pieces: dict[bytes, int]):
        children: list[dict[int, int]] = [{}]
        values = [-1]
        for piece, value in pieces.items():
            node = 0
            for byte in piece:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    values.append(-1)
                node = children[node][byte]
            values[node] = value
        self.base, self.check, self.value = [0] + [0] * 255, [0] + [-1] * 255, [-1] * 256
        place, queue, free, crowded = {0: 0}, [0], 256, 256  # every byte can reach a slot from 256 on
        for node in queue:
            slots = sorted(children[node])
            if not slots:
                continue
            while free < len(self.check) and self.check[free] >= 0:
                free += 1
            # Several children need a gap of the right shape: look beyond where such gaps ran out.
            base = first = max((free if len(slots) == 1 else max(free, crowded)) - slots[0], 0)
            while any(self.check[base + c] >= 0 for c in slots if base + c < len(self.check)):
                base += 1
            if base - first > 100:
                crowded = base
            missing = base + 256 - len(self.check)
            for array, blank in ((self.base, 0), (self.check, -1), (self.value, -1)):
                array.extend([blank] * missing)
            self.base[place[node]] = base
            for c in slots:
                child = children[node][c]
                place[child] = base + c
                self.check[base + c] = place[node]
                self.value[base + c] = values[child]
                queue.append(child)
        for array, blank in ((self.base, 0), (self.check, -1), (self.value, -1)):
            array.extend([blank] * 256)
        self.check[0] = -1  # the root is nobody's child

    def prefixes(self, text: bytes, first: int) -> Iterator[tuple[int, int]]:
        """``(end, value)`` of every piece that begins at ``first``."""
        node = 0
        for at in range(first, len(text)):
            child = self.base[node] + text[at]
            if self.check[child] != node:
                return
            node = child
            if self.value[node] >= 0:
                yield at + 1, self.value[node]


class UnigramModel:
    """Pieces with log scores; ``byte_ids`` has the piece of each byte."""

    def __init__(self, pieces: list[bytes], scores: list[float], byte_ids: list[int]):
        self.pieces, self.scores, self.byte_ids = pieces, scores, byte_ids
        byte_of = {i: b for b, i in enumerate(byte_ids)}
        normal = {p: i for i, p in enumerate(pieces) if p and i not in byte_of}
        self.spelled = [bytes([byte_of[i]]) if i in byte_of else p.replace(MARKER, b" ") for i, p in enumerate(pieces)]
        if any(MARKER in p.lstrip(MARKER) for p in normal):
            raise ValueError("a piece reaches over a space")
        self.trie = DoubleArrayTrie(normal)
        self.byte_score = min((scores[i] for i in normal.values()), default=0.0) - BYTE_COST
        self.units: dict[str, bytes] = {}

    def segment(self, text: bytes) -> list[int]:
        """The ids of the most probable segmentation; of equal ones, that whose last pieces are longest."""
        base, check, value, scores = self.trie.base, self.trie.check, self.trie.value, self.scores
        size = len(text)
        best = [0.0] + [UNREACHED] * size
        came: list[tuple[int, int]] = [(0, -1)] * (size + 1)
        for at, so_far in enumerate(best):  # sees what earlier steps have put into the list
            if so_far == UNREACHED or at == size:
                continue
            node, end = 0, at
            while end < size:
                child = base[node] + text[end]
                if check[child] != node:
                    break
                node, end = child, end + 1
                piece = value[node]
                if piece >= 0 and so_far + scores[piece] > best[end]:
                    best[end], came[end] = so_far + scores[piece], (at, piece)
            end = at + 1
            while end < size and text[end] & 0xC0 == 0x80:
                end += 1
            score = so_far + self.byte_score * (end - at)
            if score > best[end]:
                best[end], came[end] = score, (at, -1)
        ids: list[int] = []
        end = len(text)
        while end:
            at, piece = came[end]
            if piece < 0:
                ids += [self.byte_ids[b] for b in reversed(text[at:end].replace(LITERAL, MARKER[:1]))]
            else:
                ids.append(piece)
            end = at
        return ids[::-1]

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text as unsigned 32-bit integers; an empty text has none."""
        if not text:
            return np.zeros(0, dtype="<u4")
        units = UNITS.findall(" " + text)
        known = self.units
        if len(known) > MAX_UNITS:
            known.clear()
        for unit in {u for u in units if u not in known}:
            raw = unit.encode().replace(MARKER, LITERAL + MARKER[1:]).replace(b" ", MARKER)
            ids = self.segment(raw)
            known[unit] = struct.pack(f"<{len(ids)}I", *ids)
        return np.frombuffer(b"".join(map(known.__getitem__, units)), dtype="<u4")

    def decode(self, ids: Iterable[int]) -> str:
        """The text that ``encode`` was given."""
        return b"".join(map(self.spelled.__getitem__, ids))[1:].decode()


@functools.cache
def load_model(path: str) -> UnigramModel:
    """A SentencePiece model's pieces with log scores.

    Models of the BPE kind store each piece's rank instead of a probability; by Zipf's law its
    log score is then minus the logarithm of the rank.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = range(model.vocab_size())
    kept = [not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)) for i in ids]
    pieces = [model.id_to_piece(i).encode() if kept[i] else b"" for i in ids]
    scores = [model.get_score(i) for i in ids]
    normal = [s for i, s in enumerate(scores) if kept[i] and not model.is_byte(i)]
    if normal and all(s == int(s) for s in normal):
        scores = [-float(np.log(2 - s)) for s in scores]
    return UnigramModel(pieces, scores, [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """``(doc_id, ids, n_pieces, n_byte_pieces, ids_crc32, restored)`` of every whole text.

    ``model`` is a SentencePiece model file with byte pieces. ``restored`` tells whether decoding
    gives the text back. Null and empty texts have no pieces. Each input row gives one row.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32())), ("n_pieces", pa.int64()),
                        ("n_byte_pieces", pa.int64()), ("ids_crc32", pa.int64()), ("restored", pa.bool_())])

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_model(model)
        is_byte = np.zeros(len(pieces.pieces), dtype=bool)
        is_byte[pieces.byte_ids] = True
        for doc_ids, texts in text_batches(batches):
            found = [pieces.encode(t) for t in texts]
            lengths = np.array([len(x) for x in found], dtype=np.int64)
            lists = pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(lengths))).astype(np.int32),
                                             np.concatenate(found).astype(np.int32))
            yield pa.RecordBatch.from_arrays([
                pa.array(doc_ids, pa.int64()), lists, pa.array(lengths), pa.array([int(is_byte[x].sum()) for x in found], pa.int64()),
                pa.array([zlib.crc32(x.tobytes()) for x in found], pa.int64()),
                pa.array([pieces.decode(x.tolist()) == t for x, t in zip(found, texts, strict=True)])], schema=schema)
        pieces.units.clear()  # the worker goes on to other stages, which need the memory

    return id_and_text(docs).mapInArrow(
        encode, "doc_id long, ids array<int>, n_pieces long, n_byte_pieces long, ids_crc32 long, restored boolean")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, with proof that they decode to its text."""
    return encode_documents(load(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))

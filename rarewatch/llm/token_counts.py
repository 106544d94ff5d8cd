"""Token counts of whole texts, huge ones included, by encoding overlapping chunks and splicing them."""

from __future__ import annotations

import functools
import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarewatch.llm.common import arrow_rows, id_and_text, text_batches
from rarewatch.sources.tables import load

#: Characters of a chunk, and by how many neighbouring chunks overlap at first.
CHUNK, OVERLAP = 1 << 15, 256
#: Equal tokens in a row that prove two neighbouring encodings to be in step.
AGREE = 4
#: Distinct words that one worker remembers before it starts afresh.
MAX_WORDS = 1_000_000

Spans = tuple[np.ndarray, np.ndarray]  # ids, and where each token begins in the text


class WordTokens:
    """Tokens with offsets from a ``tokenizers`` file whose pieces never span white space.

    Words are cut at spaces; each distinct one is encoded once and remembered with its tokens'
    positions. ``spans`` serves chunks, ``counts`` whole texts that need no offsets.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words: dict[str, int] = {}

    def spans(self, text: str) -> Spans:
        found = self.tokenizer.encode(text, add_special_tokens=False)
        return np.array(found.ids, dtype=np.int64), np.array(found.offsets, dtype=np.int64).reshape(-1, 2)[:, 0]

    def counts(self, texts: list[str]) -> list[int]:
        split = [t.split(" ") for t in texts]
        if len(self.words) > MAX_WORDS:
            self.words.clear()
        new = list({w for t in split for w in t if w not in self.words})
        if new:
            starts = np.cumsum([0, *(len(w) + 1 for w in new)])
            at = np.searchsorted(starts, self.spans(" ".join(new))[1], side="right") - 1
            self.words.update(zip(new, np.bincount(at, minlength=len(new)).tolist(), strict=True))
        return [sum(map(self.words.__getitem__, t)) for t in split]


class PieceTokens:
    """Tokens with offsets from a SentencePiece model, which is given whole texts."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)

    def spans(self, text: str) -> Spans:
        pieces = self.model.encode(text, return_type="proto").pieces
        raw = np.frombuffer(text.encode(), dtype=np.uint8)
        char_of_byte = np.append(np.cumsum((raw & 0xC0) != 0x80) - 1, len(text))  # the library counts bytes
        begins = np.array([p.begin for p in pieces], dtype=np.int64)
        return np.array([p.id for p in pieces], dtype=np.int64), char_of_byte[begins]

    def counts(self, texts: list[str]) -> list[int]:
        return [len(x) for x in self.model.encode(texts, num_threads=1)]


def in_step(left: Spans, right: Spans, low: int, high: int) -> tuple[int, int] | None:
    """Where two encodings of overlapping text agree: the number of tokens to keep on the left and to skip on the right.

    Both must have the same ``AGREE`` tokens at the same places in a row, all within ``low`` to
    ``high``, away from either chunk's cut end.
    """
    (a, at_a), (b, at_b) = left, right
    i, j = np.flatnonzero((at_a >= low) & (at_a < high)), np.flatnonzero((at_b >= low) & (at_b < high))
    _, in_a, in_b = np.intersect1d(at_a[i] * (1 << 20) + a[i], at_b[j] * (1 << 20) + b[j], return_indices=True)
    in_a, in_b = i[in_a], j[in_b]
    for k in range(len(in_a) - AGREE + 1):
        if in_a[k + AGREE - 1] - in_a[k] == AGREE - 1 == in_b[k + AGREE - 1] - in_b[k]:
            return int(in_a[k]), int(in_b[k])
    return None


def count_tokens(text: str, spans: Callable[[str], Spans], chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Tokens of ``text``, encoding at most a chunk and its overlap at a time.

    Neighbouring chunks are spliced where both give the same tokens. Without such a place the
    overlap doubles, until at last both chunks are encoded as one, so the count stays exact.
    """
    total, skip, first = 0, 0, 0
    ids, at = spans(text[:chunk])
    end = min(chunk, len(text))
    while end < len(text):
        width = overlap
        while True:
            start = max(first, end - width)
            stop = min(len(text), start + width + chunk)
            after, at_after = spans(text[start:stop])
            margin = width // 8
            joint = in_step((ids, at), (after, at_after + start), start + margin, end - margin) if start > first else None
            if joint and joint[0] >= skip:
                total += joint[0] - skip
                ids, at, skip, first, end = after, at_after + start, joint[1], start, stop
                break
            if start == first:
                ids, at, end = after, at_after + start, stop
                break
            width *= 2
    return total + len(ids) - skip


@functools.cache
def worker_tokens(path: str) -> WordTokens | PieceTokens:
    """The worker's tokenizer; the words it remembers serve all tasks that the worker runs."""
    return PieceTokens(path) if path.endswith(".model") else WordTokens(path)


def token_counts(docs: DataFrame, tokenizer: str, limit: int) -> DataFrame:
    """Bytes and tokens of every whole text, and whether it has more tokens than ``limit``.

    ``tokenizer`` is a ``tokenizers`` file (.json) or a SentencePiece model (.model). Texts over a
    chunk's length are encoded in overlapping chunks. Null and empty texts have no tokens; each
    input row gives one row.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = worker_tokens(tokenizer)
        for doc_ids, texts in text_batches(batches):
            found = np.array(tokens.counts([t if len(t) <= CHUNK else "" for t in texts]), dtype=np.int64)
            for k, text in enumerate(texts):
                if len(text) > CHUNK:
                    found[k] = count_tokens(text, tokens.spans)
            yield arrow_rows(["doc_id", "n_bytes", "n_tokens"], [pa.int64()] * 3,
                             [doc_ids, [len(t.encode()) for t in texts], found])

    return (id_and_text(docs).mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many tokens each document takes, and which ones exceed a 2,048-token context."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_counts(load(spark, tables_dir, "documents"), path, limit=2048)

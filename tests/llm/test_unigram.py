"""Segmentations have the best score, and every text comes back."""

import itertools
import math
import random

import pytest

from rarewatch.llm.unigram import DoubleArrayTrie, UnigramModel, encode_documents, load_model

PIECES = ["<0x%02X>" % b for b in range(256)] + ["▁", "▁▁", "a", "b", "ab", "ba", "aba", "▁a", "▁ab", "é", "bé"]


@pytest.fixture(scope="module")
def model():
    rng = random.Random(2)
    return UnigramModel([p.encode() for p in PIECES], [-rng.uniform(1, 9) for _ in PIECES], list(range(256)))


def best_score(model, text):
    """By trying every way to cut the text, a character outside the pieces costing its bytes."""
    def score(part):
        if part.encode() in model.pieces[256:]:
            return model.scores[PIECES.index(part)]
        return model.byte_score * len(part.encode()) if len(part) == 1 else -math.inf
    ways = itertools.product((0, 1), repeat=len(text) - 1)
    return max(sum(map(score, "".join(c + "|" * cut for c, cut in zip(text, (*way, 0))).split("|"))) for way in ways)


def test_best_segmentation(model):
    rng = random.Random(7)
    for _ in range(60):
        text = "".join(rng.choice("ab éx") for _ in range(rng.randrange(1, 9)))
        ids = model.encode(text).tolist()
        total = sum(model.byte_score if i < 256 else model.scores[i] for i in ids)
        assert total == pytest.approx(best_score(model, "▁" + text.replace(" ", "▁")))
        assert model.decode(ids) == text


def test_trie_finds_exactly_the_pieces():
    rng = random.Random(1)
    pieces = {bytes(rng.choice(b"abc\xff\x00") for _ in range(rng.randrange(1, 6))): k for k in range(400)}
    trie = DoubleArrayTrie(pieces)
    for _ in range(300):
        text = bytes(rng.choice(b"abc\xff\x00") for _ in range(8))
        assert list(trie.prefixes(text, 1)) == [(e, pieces[text[1:e]]) for e in range(2, 9) if text[1:e] in pieces]


def test_documents_come_back(documents, odd_texts, tokenizer_dir):
    path = f"{tokenizer_dir}/piece_bpe_32k.model"
    rows = encode_documents(documents([*odd_texts, "▁▁ a▁", "  x   "]), path).collect()
    assert len(rows) == len(odd_texts) + 2 and all(r.restored for r in rows)
    assert all(load_model(path).decode(r.ids) == (odd_texts[r.doc_id] or "") for r in rows if r.doc_id < len(odd_texts))
    assert encode_documents(documents(["x"]).limit(0), path).count() == 0

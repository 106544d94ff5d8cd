"""Removed bytes equal those found by comparing every string with all others."""

import random
from collections import Counter

import pytest

from rarewatch.llm import substring_dedup
from rarewatch.llm.substring_dedup import SuffixIndex, cells, remove_repeats


def brute(texts, length):
    raws = [(t or "").encode() for t in texts]
    seen = Counter(r[i:i + length] for r in raws for i in range(len(r) - length + 1))
    out = []
    for r in raws:
        gone = bytearray(len(r))
        for i in range(len(r) - length + 1):
            if seen[r[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(r), bytes(b for b, g in zip(r, gone) if not g), spans))
    return out


@pytest.mark.parametrize("length", [80, 200])
def test_equals_comparing_all_strings(documents, odd_texts, length):
    rng = random.Random(length)
    say = lambda n: "".join(rng.choice("abcdé fgh\n") for _ in range(n))
    passages = [say(rng.randrange(60, 500)) for _ in range(6)]
    texts = [t if t is None else t[:3000] for t in odd_texts]
    texts += [say(rng.randrange(300)) + rng.choice(passages) + say(rng.randrange(300)) for _ in range(25)]
    texts += ["x" * 700, "ab" * 300, passages[0], passages[0], passages[1][5:-7], say(199) + passages[2] * 2, "q" * 150 + "r" * 150]
    edited = list(passages[3] * 2)
    edited[len(edited) // 2] = "#"
    texts.append("".join(edited))
    rows = {r.doc_id: (r.n_bytes, bytes(r.kept), len(r.removed)) for r in remove_repeats(documents(texts), length).collect()}
    assert rows == dict(enumerate(brute(texts, length)))


def test_cells_hold_every_string_once(monkeypatch):
    text = bytes(random.Random(1).choice(b"abc") for _ in range(5000)) + b"z" * 400
    whole = list(cells(text, 200))
    assert [s for first, n, _, _ in whole for s in range(first, first + n)] == list(range(len(text) - 199))
    monkeypatch.setattr(substring_dedup, "SLICE", 700)
    sliced = list(cells(text, 200))
    place = lambda found: {s: first + anchor for first, n, anchor, _ in found for s in range(first, first + n)}
    assert place(sliced) == place(whole)


def test_levels_merge_like_a_counter(spark):
    index = SuffixIndex()
    for batch in range(5):
        index.add(spark.createDataFrame([(batch,), (batch + 1,), (99 + batch,)], "core long"))
    assert set(index.levels) == {0, 2}
    assert {r.core for r in index.repeated().collect()} == {1, 2, 3, 4}


def test_rows_that_share_an_id_or_have_none(documents):
    say = lambda seed: "".join(random.Random(seed).choices("abcdefgh ", k=300))
    docs = documents([say(1), say(1), say(2), say(2), say(3), say(4)], [1, None, 2, 2, 2, None])
    rows = sorted(((r.doc_id or 0, bytes(r.kept).decode()) for r in remove_repeats(docs).collect()))
    assert rows == [(0, ""), (0, say(4)), (1, ""), (2, ""), (2, ""), (2, say(3))]


def test_no_documents(documents):
    assert remove_repeats(documents(["x"]).limit(0)).count() == 0

"""Contamination equals a plain search for every window of every item."""

import hashlib
import random
import re

from rarewatch.llm import decontamination
from rarewatch.llm.decontamination import Words, contamination, words_of

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def brute(text, items, window):
    words, hit, held = plain_words(text), set(), set()
    for item, passage in items:
        own = plain_words(passage)
        for first in range(max(1, len(own) - window + 1) if own else 0):
            part = own[first:first + window]
            for at in range(len(words) - len(part) + 1):
                if words[at:at + len(part)] == part:
                    hit.update(range(at, at + len(part)))
                    held.update([] if item is None else [str(item)])
    digest = hashlib.sha256(",".join(sorted(held)).encode()).hexdigest()
    return len(words), len(hit), len(held), digest, len(hit) > 0 and 20 * len(hit) >= len(words)


def test_equals_plain_search(spark, documents, odd_texts, monkeypatch):
    rng = random.Random(1)
    say = lambda n: " ".join(rng.choice("The of AND to été in-it 42 x".split()) for _ in range(n))
    items = [(i, say(rng.choice((1, 2, 3, 5, 14, 30)))) for i in range(12)]
    items += [(12, items[4][1]), (13, None), (14, "..."), (2, items[3][1]), (None, "x"), (None, "été 42 in-it")]
    texts = [*odd_texts, *(say(rng.randrange(60)) for _ in range(40))]
    texts += [say(20) + ". " + items[rng.randrange(12)][1].upper() + "\n" + say(rng.choice((5, 900))) for _ in range(30)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = {i: brute(t, items, 13) for i, t in enumerate(texts)}
    found = {r[0]: tuple(r)[1:] for r in contamination(documents(texts), benchmark).collect()}
    assert found == expected
    assert any(v[4] for v in expected.values()) and not all(v[4] for v in expected.values())
    monkeypatch.setattr(decontamination, "BLOCK_WINDOWS", 90)  # now several passes over the documents
    again = contamination(documents(texts).union(documents(texts[-1:], [99])).union(documents(texts[-1:], [99])), benchmark)
    rows = sorted((tuple(r) for r in again.collect()), key=str)
    assert rows == sorted([(i, *v) for i, v in expected.items()] + [(99, *expected[len(texts) - 1])] * 2, key=str)


def test_empty_tables(spark, documents):
    benchmark = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert contamination(documents(["a"]).limit(0), benchmark).count() == 0
    row = contamination(documents(["a b c"]), benchmark.limit(0)).first()
    assert (row.n_words, row.n_hit, row.contaminated) == (3, 0, False)


def test_words_split_as_the_pattern_does():
    text = "".join(map(chr, [*range(1, 0x250), 0x3000, 0x1F600]))
    assert [w.decode() for w in words_of(text)] == plain_words(text)


def test_word_places_and_hashes(monkeypatch):
    monkeypatch.setattr(decontamination, "PIECE", 7)
    for text in ("", " ", "one", " one two", "one, two; one " * 9, "x" * 600 + " " + "x" * 600 + " y", "é ü é"):
        words = Words(text)
        assert list(words.run(0, len(words))) == words_of(text)
        assert len(set(words.hashes.tolist())) == len(set(words_of(text)))

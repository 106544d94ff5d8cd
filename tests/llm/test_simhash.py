"""Fingerprints and their components equal a brute-force version."""

import itertools
import random

import xxhash

from rarewatch.llm.simhash import fingerprint, link_fingerprints, near_duplicates


def brute_fingerprint(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        lower = lower.replace(c, " ")
    words = [w for w in lower.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(points, max_bits):
    group = {p: p for p in points}
    for a, b in itertools.combinations(points, 2):
        if (points[a] ^ points[b]).bit_count() <= max_bits and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {p: low if g == high else g for p, g in group.items()}
    return group


def test_components_equal_all_pairs(documents, odd_texts):
    rng = random.Random(3)
    base = [[rng.choice("alpha beta gamma delta epsilon zeta eta theta".split()) + str(rng.randrange(40))
             for _ in range(120)] for _ in range(6)]
    texts = list(odd_texts)
    for words in base:
        for changes in (0, 0, 1, 1, 2, 4, 30):
            copy = list(words)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = "changed" + str(rng.randrange(9))
            texts.append(" ".join(copy))
    points = {i: brute_fingerprint(t) for i, t in enumerate(texts)}
    expected = brute_components(points, 3)
    rows = near_duplicates(documents(texts), shingle=3, max_bits=3).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {
        i: (f"{points[i]:016x}", expected[i]) for i in points}
    assert len(set(expected.values())) < len(texts) - 10


def test_links_of_up_to_three_bits_anywhere(spark):
    rng = random.Random(5)
    points = {rng.getrandbits(64) for _ in range(20)}
    for p in list(points):
        for _ in range(4):
            for bit in rng.sample(range(64), rng.choice((1, 2, 3, 4))):
                p ^= 1 << bit
            points.add(p)
    signed = {p: p - (1 << 64) if p >> 63 else p for p in points}
    expected = brute_components({signed[p]: p for p in points}, 3)
    found = link_fingerprints(spark.createDataFrame([(s,) for s in signed.values()], "bits long"), 3).collect()
    assert {r.bits: r.component for r in found} == expected


def test_no_documents(documents):
    assert near_duplicates(documents(["x"]).limit(0), 3, 3).count() == 0


def test_half_of_the_hashes_is_not_over_half():
    assert fingerprint("a b c d", 3) == brute_fingerprint("a b c d")

"""Toxicity scores from a learned lexicon, fuzzy term matching and the words around each match.

1. The lexicon is learned: word stems that toxic documents of a labelled sample hold and others don't.
2. Misspelled terms are caught by an automaton that accepts every word within one edit of a lexicon
   stem. It is the intersection of the stems' trie with their Levenshtein automata, made
   deterministic as words are read, so most words are dismissed after a few letters.
3. Matches count as quotation if quoting or reporting marks stand in the window around them, and
   as abuse otherwise. A logistic regression weighs exact and misspelled abuse and quotation.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarewatch.llm.common import arrow_rows, id_and_text, stored, text_batches
from rarewatch.llm.logistic import fit, labelled_sample, probability
from rarewatch.sources.tables import load

#: Letters in a stem.
SHORTEST, LONGEST = 4, 12
#: A stem needs this many toxic documents, and this share of toxic ones among those that hold it.
LEAST_DOCUMENTS, PRECISION = 8, 0.95
#: A stem is lengthened while the longer one is in this share of its documents.
SAME_STEM = 0.8
#: Stems with fewer letters must match exactly; longer ones may have one edit.
FUZZY_LETTERS = 5
#: Words on either side of a match that tell quotation from abuse.
CONTEXT = 8
QUOTES = '"“”„«»‹›'
REPORTING = frozenset("said says saying wrote writes quote quoted quotes called word term dit écrit dijo escribió sagte schrieb".split())
MAX_WORDS = 1_000_000
EDGES = ".,;:!?()[]{}<>'`*_~-…" + QUOTES


class StemAutomaton:
    """Finds out whether a word begins with a stem (1), with a misspelled stem (2), or neither (0)."""

    def __init__(self, stems: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[int] = [0]  # letters of the stem that ends at the node
        for stem in stems:
            node = 0
            for letter in stem:
                node = self.children[node].setdefault(letter, len(self.children))
                if node == len(self.children):
                    self.children.append({})
                    self.ends.append(0)
            self.ends[node] = len(stem)
        self.states: dict[frozenset, int] = {}
        self.members: list[frozenset] = []
        self.accepts: list[int] = []
        self.moves: list[dict[str, int]] = []
        self.start = self._state({(0, 0)})
        self.known: dict[str, int] = {}

    def _state(self, members: set[tuple[int, int]]) -> int:
        """The number of a set of ``(trie node, edits)``, with the nodes that a missing letter also reaches."""
        closed = members | {(child, 1) for node, edits in members if not edits for child in self.children[node].values()}
        key = frozenset(m for m in closed if not m[1] or (m[0], 0) not in closed)
        if key not in self.states:
            self.states[key] = len(self.members)
            self.members.append(key)
            exact = any(self.ends[n] for n, edits in key if not edits)
            fuzzy = any(self.ends[n] >= FUZZY_LETTERS for n, edits in key if edits)
            self.accepts.append(1 if exact else 2 if fuzzy else 0)
            self.moves.append({})
        return self.states[key]

    def _move(self, state: int, letter: str) -> int:
        after = set()
        for node, edits in self.members[state]:
            for other, child in self.children[node].items():
                if other == letter or not edits:
                    after.add((child, edits + (other != letter)))
            if not edits:
                after.add((node, 1))  # an extra letter
        self.moves[state][letter] = found = self._state(after)
        return found

    def match(self, word: str) -> int:
        found = self.known.get(word)
        if found is None:
            if len(self.known) > MAX_WORDS:
                self.known.clear()
            state, found = self.start, 0
            for letter in word.strip(EDGES):
                state = self.moves[state].get(letter) or self._move(state, letter)
                if self.accepts[state]:
                    found = self.accepts[state]
                    if found == 1:
                        break
                if not self.members[state]:
                    break
            self.known[word] = found
        return found


def is_quoted(words: list[str], at: int) -> bool:
    """Whether the word stands in quotation marks or near a word of reporting."""
    window = words[max(0, at - CONTEXT):at + CONTEXT + 1]
    before, after = words[max(0, at - CONTEXT):at + 1], words[at:at + CONTEXT + 1]
    marks = any(w[:1] and w[0] in QUOTES for w in before) and any(w[-1:] and w.rstrip(".,;:!?")[-1:] in QUOTES and w.rstrip(".,;:!?") for w in after)
    return marks or any(w.strip(EDGES) in REPORTING for w in window)


def features(text: str, automaton: StemAutomaton) -> tuple[float, float, float]:
    """Counts, on a logarithmic scale, of abuse in exact and misspelled terms, and of quoted terms."""
    words = text.lower().split()
    exact = fuzzy = quoted = 0
    for at, found in enumerate(map(automaton.match, words)):
        if found:
            if is_quoted(words, at):
                quoted += 1
            elif found == 1:
                exact += 1
            else:
                fuzzy += 1
    return float(np.log1p(exact)), float(np.log1p(fuzzy)), float(np.log1p(quoted))


def learn_stems(texts: DataFrame) -> list[str]:
    """Stems that mark toxic documents, from ``texts(doc_id, text, label)`` of a bounded sample."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, clean = Counter(), Counter()
        for batch in batches:
            labels = batch.column(2).to_pylist()
            for label, text in zip(labels, batch.column(1).to_pylist(), strict=True):
                words = {w.strip(EDGES) for w in (text or "").lower().split()}
                stems = {w[:n] for w in words for n in range(SHORTEST, min(len(w), LONGEST) + 1)}
                (toxic if label else clean).update(stems)
        stems = list(toxic.keys() | clean.keys())
        yield arrow_rows(["stem", "toxic", "clean"], [pa.string(), pa.int64(), pa.int64()],
                         [stems, [toxic[s] for s in stems], [clean[s] for s in stems]])

    rows = (texts.mapInArrow(count, "stem string, toxic long, clean long").groupBy("stem")
            .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
            .where((F.col("toxic") >= LEAST_DOCUMENTS) & (F.col("toxic") >= PRECISION * (F.col("toxic") + F.col("clean"))))
            .select("stem", "toxic").collect())
    support = dict(map(tuple, rows))
    chosen: list[str] = []
    for stem in sorted(support):  # a stem comes right before those that begin with it
        if chosen and stem.startswith(chosen[-1]):
            if support[stem] >= SAME_STEM * support[chosen[-1]]:
                chosen[-1] = stem
        else:
            chosen.append(stem)
    return chosen


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, score)``: how likely each whole text is toxic, learned from ``labels(doc_id, toxic)``.

    At most ``SAMPLE_ROWS`` labelled documents are learned from. Null and empty texts get the score
    of a text without any listed term. Without labels of both kinds all documents score alike. Each
    input row gives one row.
    """
    docs = id_and_text(docs)
    sample = stored(docs.join(F.broadcast(labelled_sample(labels, "toxic")), "doc_id")
                    .select("doc_id", "text", "label"), "toxicity-sample")
    stems = learn_stems(sample)

    def scan(batches: Iterable[pa.RecordBatch], weights: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
        automaton = StemAutomaton(stems)
        for doc_ids, texts in text_batches(batches):
            found = np.array([features(t, automaton) for t in texts])
            if weights is None:
                yield arrow_rows(["doc_id", "x", "y", "z"], [pa.int64()] + [pa.float64()] * 3, [doc_ids, *found.T])
            else:
                score = probability(found @ weights[:-1] + weights[-1])
                yield arrow_rows(["doc_id", "score"], [pa.int64(), pa.float64()], [doc_ids, score])

    known = (sample.select("doc_id", "text").mapInArrow(scan, "doc_id long, x double, y double, z double")
             .join(sample.select("doc_id", "label").distinct(), "doc_id").select("x", "y", "z", "label").collect())
    rows = np.array(known, dtype=np.float64).reshape(-1, 4)
    weights = fit(rows[:, :3], rows[:, 3])
    return docs.mapInArrow(lambda batches: scan(batches, weights), "doc_id long, score double")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids, chosen by checksum, is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = load(spark, tables_dir, "labels").where(~held_out)
    return toxicity(load(spark, tables_dir, "documents"), labels).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

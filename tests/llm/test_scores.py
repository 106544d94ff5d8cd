"""Quality and toxicity: held-out accuracy, shrinkage by hand, and the fuzzy matcher against edit distances."""

import itertools
import os
import random

import pytest

from rarewatch.llm.quality import document_quality, quality
from rarewatch.llm.toxicity import FUZZY_LETTERS, StemAutomaton, document_toxicity, features, toxicity


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i, *itertools.accumulate(range(1, len(b) + 1), lambda left, j, r=row, x=x: min(left + 1, r[j] + 1, r[j - 1] + (x != b[j - 1])), initial=i)][1:]
    return row[-1]


def test_automaton_equals_edit_distance():
    rng = random.Random(3)
    word = lambda low, high: "".join(rng.choice("abc") for _ in range(rng.randrange(low, high)))
    stems = sorted({word(4, 8) for _ in range(5)})
    automaton = StemAutomaton(stems)
    for _ in range(800):
        text = word(1, 10)
        expected = 1 if text.startswith(tuple(stems)) else 2 if any(
            edits(text[:n], s) <= 1 for s in stems if len(s) >= FUZZY_LETTERS for n in range(len(text) + 1)) else 0
        assert automaton.match(text) == expected, (text, stems)


def test_quotation_is_told_from_abuse():
    automaton = StemAutomaton(["idiot"])  # sentences made up for the test
    assert features("you are an idiot and an idjot", automaton)[2] == 0
    exact, fuzzy, quoted = features('the word "idiot," comes from an old language', automaton)
    assert exact == fuzzy == 0 < quoted


def test_toxic_documents_of_the_held_out_fold(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    rows = document_toxicity(spark, tables).join(labels, "doc_id").where("held_out").collect()
    assert sum(r.predicted == r.toxic for r in rows) >= 0.97 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_good_documents_are_kept(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    rows = document_quality(spark, tables).join(labels, "doc_id").select("keep", labels["quality"]).collect()
    good, bad = ([r.keep for r in rows if r.quality == q] for q in (1, 0))
    assert sum(good) >= 0.995 * len(good) and sum(bad) <= 0.1 * len(bad)


@pytest.fixture
def labels(spark):
    return spark.createDataFrame([(i, i % 2, i % 2, "x") for i in range(40)] + [(None, 1, 1, "x"), (3, None, None, "x")],
                                 "doc_id long, quality int, toxic int, score string")


def test_odd_rows_and_empty_tables(documents, odd_texts, labels):
    docs = documents(odd_texts).union(documents(odd_texts[:1], [1]))
    for run in (lambda d, x: quality(d, x, "source", "lang"), toxicity):
        assert run(docs, labels).count() == len(odd_texts) + 1
        assert run(docs, labels.limit(0)).count() == len(odd_texts) + 1
        assert run(docs.limit(0), labels).count() == 0


def test_sites_with_a_bad_record_lower_their_documents(spark, labels):
    good, bad = "some plain words in a row of text", "buy buy buy buy buy buy ### ### ### ###"
    texts = [(i, good if i % 2 else bad, "x", "y") for i in range(40)]
    texts += [(100 + i, bad if i < 39 else good, "junk", "p") for i in range(40)] + [(200, good, "single", "p")]
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string, lang string")
    rows = {r.doc_id: r for r in quality(docs, labels, "source", "lang").collect()}
    assert rows[139].evidence == pytest.approx(rows[200].evidence)
    assert rows[139].path_share < rows[139].site_share < rows[200].site_share
    assert rows[139].quality < rows[200].quality

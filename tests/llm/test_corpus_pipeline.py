"""Stages judge every row by itself, also where rows share an id or have none."""

import random

import pytest

from corpus_pipeline import drop_contaminated, keep_good, keep_one_of_near_duplicates


def say(seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(80))


@pytest.fixture
def kept(spark, documents, tmp_path):
    """Ids and texts that a stage keeps; text 0 is a benchmark item, and labels call short repeats junk."""
    spark.createDataFrame([(1, say(0))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(100, 140)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")

    def run(stage, texts, ids):
        docs = documents(texts, ids)
        found = stage(spark, docs, str(tmp_path))
        assert found.columns == docs.columns
        return sorted(((r.doc_id, r.text) for r in found.collect()), key=str)
    return run


def test_one_row_of_each_group_of_copies_stays(kept):
    texts = [say(1), say(1), say(1), say(1), say(2), say(3), say(3), say(4)]
    assert kept(keep_one_of_near_duplicates, texts, [5, 5, 7, None, 5, None, None, 9]) == sorted(
        [(5, say(1)), (5, say(2)), (None, say(3)), (9, say(4))], key=str)


def test_rejected_rows_leave_others_with_their_id(kept):
    assert kept(drop_contaminated, [say(0), say(1), say(0), say(2)], [5, 5, None, None]) == sorted(
        [(5, say(1)), (None, say(2))], key=str)


def test_junk_rows_leave_good_ones_with_their_id(kept):
    junk = "## || " * 40  # made up for the test
    texts = [say(i) if i % 2 else junk for i in range(100, 140)] + [junk, say(1), junk, say(2)]
    ids = [*range(100, 140), 5, 5, None, None]
    assert kept(keep_good, texts, ids) == sorted([(i, t) for i, t in zip(ids, texts) if t != junk], key=str)

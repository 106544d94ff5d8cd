import os

import pytest

from rarewatch.session import local_session


@pytest.fixture(scope="session")
def spark():
    return local_session(cores=4, shuffle_partitions=4, app="rarewatch-llm-tests")


@pytest.fixture
def documents(spark):
    """Build a documents table from texts, with an extra column whose name clashes with operators' own."""
    def build(texts, ids=None):
        rows = [(i, t, "en", "site", None if t is None else len(t), "extra")
                for i, t in zip(ids or range(len(texts)), texts, strict=True)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score string")
    return build


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


#: Texts made up for the tests: empty, odd white space, marks that change length in UTF-8, special strings.
ODD_TEXTS = [None, "", " ", "a", "  a  b ", "a \n b\n \nc\t d", "x <|endoftext|> y", "it 's don't", "é é ́b ß ŉ İ",
             "１２３ 4567", "漢字 かな", "\x00 \x1c a", "▁ marker", "word " * 9000, "the same text", "the same text"]


@pytest.fixture(scope="session")
def odd_texts():
    return ODD_TEXTS


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]

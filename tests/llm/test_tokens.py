"""Token files decode to the library's ids; chunked counts equal whole encodings."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from rarewatch.llm.byte_tokens import TextEncoder
from rarewatch.llm.token_counts import PieceTokens, WordTokens, count_tokens, token_counts
from rarewatch.llm.token_files import pack, read_token_blocks, unpack, write_token_blocks


@pytest.mark.parametrize("top", [1, 200, 70_000, 2**32])
def test_packed_ids_come_back(top):
    ids = np.random.default_rng(1).integers(0, top, 50_001, dtype=np.uint32)
    assert (unpack(*pack(ids), len(ids)) == ids).all()


def test_token_files_hold_the_library_ids(documents, odd_texts, tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    rows = read_token_blocks(write_token_blocks(documents(odd_texts), path, 2)).orderBy("doc_id").collect()
    library, start = Tokenizer.from_file(path), 0
    assert len(rows) == len(odd_texts)
    for i, (row, text) in enumerate(zip(rows, odd_texts, strict=True)):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        assert tuple(row) == (i, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_remembered_words_keep_their_ids(odd_texts, tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    encoder, library = TextEncoder(path), Tokenizer.from_file(path)
    texts = [*[t or "" for t in odd_texts], "two  spaces", " first", "last ", "a \n b", "naïve 日本 words", "words naïve 日本"]
    whole = [library.encode(t, add_special_tokens=False).ids for t in texts]
    for _ in range(2):
        assert [ids.tolist() for ids in encoder.encode(texts)] == whole
    assert [encoder.encode([t])[0].tolist() for t in reversed(texts)] == whole[::-1]


def test_no_documents_give_no_rows(documents, tokenizer_dir):
    none = documents(["x"]).limit(0)
    assert read_token_blocks(write_token_blocks(none, f"{tokenizer_dir}/byte_bpe_50k.json", 2)).count() == 0
    assert token_counts(none, f"{tokenizer_dir}/word_bpe_49k.json", 5).count() == 0


@pytest.mark.parametrize(("kind", "file"), [(WordTokens, "word_bpe_49k.json"), (PieceTokens, "piece_bpe_32k.model")])
def test_spliced_chunks_count_as_the_whole_text(kind, file, odd_texts, tokenizer_dir):
    tokens = kind(f"{tokenizer_dir}/{file}")
    texts = [t or "" for t in odd_texts] + ["".join(np.random.default_rng(k).choice(list("ab é\n,"), 900)) for k in range(20)]
    whole = [len(tokens.spans(t)[0]) for t in texts]
    assert [count_tokens(t, tokens.spans, chunk=120, overlap=16) for t in texts] == whole
    assert tokens.counts(texts) == whole


def test_text_without_stable_boundary_is_encoded_as_one(tokenizer_dir):
    tokens = WordTokens(f"{tokenizer_dir}/word_bpe_49k.json")
    text = "aab" * 700  # a single word: no two chunks need to agree anywhere
    assert count_tokens(text, tokens.spans, chunk=100, overlap=8) == len(tokens.spans(text)[0])


def test_counts_of_documents(documents, odd_texts, tokenizer_dir):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    for row in token_counts(documents(odd_texts), path, limit=2).collect():
        text = odd_texts[row.doc_id] or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), n, n > 2)

"""Token ids of whole texts from a ``tokenizers`` file, encoding each distinct word once per worker."""

from __future__ import annotations

import functools
import json
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

#: Distinct words remembered by one worker before it starts afresh (about 150 bytes each).
MAX_WORDS = 1_000_000
#: New words that the library gets in one string; longer strings take it more time a word.
WORDS_A_CALL = 64


class TextEncoder:
    """Encode texts as the library does with ``add_special_tokens=False``.

    A byte-level BPE tokenizer with the usual word pattern starts a new piece at every space that
    stands between two other characters, so a text's ids are those of its words, each with the
    space before it. Distinct words are encoded once and remembered. Texts in which white space
    follows a space, and all texts of other kinds of tokenizer, go to the library whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        spec = json.loads(self.tokenizer.to_str())
        pre = spec["pre_tokenizer"] or {}
        self.by_word = (spec["normalizer"] is None and spec["model"]["type"] == "BPE" and pre.get("type") == "ByteLevel"
                        and pre.get("use_regex", False) and not pre.get("add_prefix_space", True)
                        and not any(" " in t["content"] or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"]))
        if self.by_word:
            size = self.tokenizer.get_vocab_size(with_added_tokens=True)
            added = {t["id"] for t in spec["added_tokens"]}
            names = [self.tokenizer.id_to_token(i) or "" for i in range(size)]
            self.n_bytes = np.array([len(x.encode() if i in added else x) for i, x in enumerate(names)], dtype=np.int64)
        self.words: dict[str, bytes | None] = {}
        self.firsts: dict[str, bytes] = {}

    def whole(self, texts: list[str]) -> list[bytes]:
        """Ids of texts, straight from the library, as little-endian 32-bit integers."""
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype="<u4").tobytes() for x in found]

    def _learn(self, firsts: list[str], others: list[list[str]]) -> None:
        """Remember the ids of words that begin a text, and of all others with the space before them."""
        if len(self.words) + len(self.firsts) > MAX_WORDS:
            self.words.clear()
            self.firsts.clear()
        begin = list(set(firsts).difference(self.firsts))
        self.firsts.update(zip(begin, self.whole(begin), strict=True))
        unknown = set(chain.from_iterable(others)).difference(self.words)
        odd = [w for w in unknown if not w or w[0].isspace()]
        self.words.update(dict.fromkeys(odd))
        new = list(unknown.difference(odd))
        if new:
            strings = [" " + " ".join(new[k:k + WORDS_A_CALL]) for k in range(0, len(new), WORDS_A_CALL)]
            found = b"".join(self.whole(strings))
            # Only the space before each word is a space, so a word ends where the next space stands.
            text = np.frombuffer("".join([*strings, " "]).encode(), dtype=np.uint8)
            ends = np.cumsum(self.n_bytes[np.frombuffer(found, dtype="<u4")])
            cuts = (4 * np.searchsorted(ends, np.flatnonzero(text == ord(" ")), side="right")).tolist()
            self.words.update(zip(new, map(found.__getitem__, map(slice, cuts, cuts[1:])), strict=True))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of every text as unsigned 32-bit integers."""
        if not self.by_word:
            return [np.frombuffer(x, dtype="<u4") for x in self.whole(texts)]
        others = [t.split(" ") for t in texts]
        firsts = [words.pop(0) for words in others]
        self._learn(firsts, others)
        out: list = []
        for text, first, words in zip(texts, firsts, others, strict=True):
            try:
                ids = b"".join([self.firsts[first], *map(self.words.__getitem__, words)])
            except TypeError:  # one of the words has no ids of its own
                ids = self.whole([text])[0]
            out.append(np.frombuffer(ids, dtype="<u4"))
        return out


@functools.cache
def text_encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file; its words serve all tasks that the worker runs."""
    return TextEncoder(path)

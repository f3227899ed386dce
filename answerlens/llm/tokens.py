"""Token ids of whole texts, with the ids of words already seen remembered."""

from __future__ import annotations

import os
import sys
from array import array
from functools import lru_cache

from tokenizers import Tokenizer

#: Words remembered per Python worker; beyond it the memory starts anew.
REMEMBERED_WORDS = 700_000


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    moved = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(moved)}


def _packed(ids: list[int]) -> bytes:
    numbers = array("I", ids)
    if sys.byteorder == "big":
        numbers.byteswap()
    return numbers.tobytes()


class WordEncoder(dict):
    """Ids by word for a lower-casing tokenizer that drops white space.

    Text is cut at spaces, tabs and line ends only, and such a tokenizer joins
    nothing across them, so the ids equal those of the whole text.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        letters = _byte_letters()
        self._letters = {chr(c): "".join(letters[b] for b in chr(c).encode()) for c in range(128, 0x130)}
        self[""] = b""

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
            self[""] = b""
        if word.isalpha() and (word.isascii() or max(word) < "İ"):
            # One word of plain letters needs no splitting, only the model.
            low = word.lower()
            if low != word:
                ids = self[low]
            else:
                spelt = low if low.isascii() else "".join([self._letters.get(c, c) for c in low])
                ids = _packed([t.id for t in self._model.tokenize(spelt)])
        elif word[-1] in ".," and word[:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1]]
        else:
            ids = _packed(self._tokenizer.encode(word, add_special_tokens=False).ids)
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit numbers."""
        words = text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")
        return b"".join([self[w] for w in words])


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The worker's encoder for the tokenizer file at ``path``; it outlives a task."""
    return WordEncoder(path)


def tokenizer_file(name: str) -> str:
    """``name`` in the folder of tokenizer files that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)

"""Hashes of all words of a text in a few array operations."""

from __future__ import annotations

import numpy as np

_rng = np.random.default_rng(77003)
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_PLACE = _rng.integers(1, 2**63, 4096, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Each 64-bit value scrambled, so that nearby values become unrelated."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x9FB21C651E98DF25)
    return x ^ (x >> np.uint64(32))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it; the first one does."""
    out = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=out[1:])
    return out


#: Bytes by kind: 0 white space, 1 letters, digits and all beyond ASCII, 2 marks.
KIND = np.array([0 if b <= 32 else 1 if b >= 128 or chr(b).isalnum() else 2 for b in range(256)], np.uint8)


def word_hashes(text: str, marks: bool = False) -> np.ndarray:
    """A 64-bit hash of each white-space separated word of ``text``, lower case, in order.

    With ``marks``, runs of punctuation and symbols are words of their own.
    """
    data = np.frombuffer(text.lower().encode(), np.uint8)
    if not len(data):
        return np.empty(0, np.uint64)
    kind = KIND[data] if marks else (data > 32).view(np.uint8)
    heads = np.flatnonzero(run_starts(kind))
    sizes = np.diff(heads, append=len(data))
    place = np.arange(len(data)) - np.repeat(heads, sizes)
    hashed = np.add.reduceat(_BYTE[data] * _PLACE[place & 4095], heads)
    return mixed(hashed + sizes.astype(np.uint64))[kind[heads] > 0]


def shingles(words: np.ndarray, size: int = 5) -> np.ndarray:
    """A hash of every ``size`` words in a row; a shorter text is one shingle."""
    if not len(words):
        return words
    size = min(size, len(words))
    out = words[: len(words) - size + 1].copy()
    for i in range(1, size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[i : len(words) - size + 1 + i]
    return mixed(out)

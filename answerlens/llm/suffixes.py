"""Suffix ordering of one block of text by a difference cover modulo three."""

from __future__ import annotations

import numpy as np

# Three names of this many bits fill one 64-bit key.
_NAME_BITS = 21
MAX_SYMBOLS = (1 << _NAME_BITS) - 8
#: Blocks up to this size sort fastest: three names and a position share a key.
FAST_SYMBOLS = (1 << 16) - 8


def _order(keys: np.ndarray, bits: int) -> np.ndarray:
    """Stable order of ``keys``, which take ``bits`` bits each."""
    at = len(keys).bit_length()
    if bits + at > 64:
        return np.argsort(keys, kind="stable")
    packed = np.sort((keys << np.uint64(at)) | np.arange(len(keys), dtype=np.uint64))
    return (packed & np.uint64((1 << at) - 1)).astype(np.int64)


def _key(parts: list[np.ndarray], bits: list[int]) -> np.ndarray:
    key = parts[0]
    for part, width in zip(parts[1:], bits[1:], strict=True):
        key = (key << np.uint64(width)) | part
    return key


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``text`` (unsigned symbols from 1 up), sorted.

    Suffixes starting at positions 1 and 2 modulo 3 are named by their first
    three symbols; if names repeat, the string of names is sorted the same way.
    The remaining suffixes are merged in by one or two symbols and a known rank.
    """
    n = len(text)
    if n > MAX_SYMBOLS:
        raise ValueError(f"{n} symbols exceed the {MAX_SYMBOLS} of one block")
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: text[i:].tolist()), np.int64)
    s = np.zeros(n + 3, np.uint64)
    s[:n] = text
    wide = int(s.max()).bit_length()
    # Position n, an empty suffix, joins the first group when that keeps the
    # two groups' names from running into each other.
    one, two, rest = np.arange(1, n + 1, 3), np.arange(2, n, 3), np.arange(0, n, 3)
    sample = np.concatenate((one, two))
    keys = _key([s[sample], s[sample + 1], s[np.minimum(sample + 2, n + 2)]], [wide] * 3)
    order = _order(keys, 3 * wide)
    ordered = keys[order]
    names = np.empty(len(sample), np.uint64)
    new = np.r_[True, ordered[1:] != ordered[:-1]]
    names[order] = np.cumsum(new).astype(np.uint64)
    if not new.all():
        order = suffix_order(names)
        names[order] = np.arange(1, len(sample) + 1, dtype=np.uint64)
    rank = np.zeros(n + 3, np.uint64)
    rank[sample] = names
    top = len(sample).bit_length()
    sampled = sample[order]
    one, two = sampled[sampled % 3 == 1], sampled[sampled % 3 == 2]
    one = one[one < n]
    # A remaining suffix compares with those at 1 modulo 3 after one symbol,
    # with those at 2 modulo 3 after two.
    by_one = [_key([s[x], rank[x + 1]], [wide, top]) for x in (rest, one)]
    own = _order(by_one[0], wide + top)
    rest = rest[own]
    by_two = [_key([s[x], s[x + 1], rank[x + 2]], [wide, wide, top]) for x in (rest, two)]
    ahead = np.searchsorted(by_one[1], by_one[0][own]) + np.searchsorted(by_two[1], by_two[0])
    out = np.full(n, -1, np.int64)
    out[np.arange(len(rest)) + ahead] = rest
    out[out < 0] = sampled[sampled < n]
    return out


def repeated_starts(text: np.ndarray, valid: np.ndarray, length: int) -> np.ndarray:
    """Marks each valid start whose ``length`` bytes begin at another valid start too.

    ``valid`` marks starts with ``length`` bytes of text behind them. In sorted
    order equal strings are neighbours, so only neighbours are compared.
    """
    ordered = suffix_order(text.astype(np.uint64) + np.uint64(1))
    ordered = ordered[valid[ordered]]
    same = np.zeros(len(ordered) + 1, bool)
    words = np.lib.stride_tricks.sliding_window_view(text, length) if len(text) >= length else text[:0]
    ends = text[np.minimum(ordered + length - 1, len(text) - 1)]
    alike = np.flatnonzero((text[ordered[1:]] == text[ordered[:-1]]) & (ends[1:] == ends[:-1]))
    for some in np.array_split(alike, len(alike) // 16384 + 1):
        same[some + 1] = (words[ordered[some]] == words[ordered[some + 1]]).all(axis=1)
    out = np.zeros(len(text), bool)
    out[ordered[same[1:] | same[:-1]]] = True
    return out

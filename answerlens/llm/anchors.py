"""Content-chosen anchors: which stretches of a byte string could occur elsewhere.

Every window of ``length`` bytes is keyed by its anchor, the k-gram of the
window whose hash is smallest (the leftmost of equals). Equal windows choose
equal anchors at the same offset, wherever they stand, so comparing windows
only within one anchor loses no repeat. Neighbouring windows mostly share an
anchor; a *run* is a maximal row of window starts that do.
"""

from __future__ import annotations

import numpy as np
import xxhash

GRAM = 32
_POSITION_BITS = 24
_BLOCK = 1 << 23
_rng = np.random.default_rng(20240229)
_BYTE = _rng.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = _rng.integers(0, 2**63, 8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """64-bit hash of each GRAM-byte substring, built by doubling its length."""
    h, size = _BYTE[data], 1
    while size < GRAM:
        h = h[:-size] * _STEP[size.bit_length() - 1] + h[size:]
        h ^= h >> np.uint64(29)
        size *= 2
    return h


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :]) if width > size else values


def runs(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(anchor hash, run hash, first start, last start) of every run of ``data``.

    The run hash covers all bytes of the run's windows. Text longer than a
    block is walked in overlapping blocks; a run may be cut there, which only
    makes two runs of one.
    """
    found: list[tuple[np.ndarray, ...]] = []
    for base in range(0, max(1, len(data) - length + 1), _BLOCK):
        block = np.frombuffer(data, np.uint8, min(len(data) - base, _BLOCK + length - 1), base)
        if len(block) < length:
            continue
        h = gram_hashes(block)
        low = np.uint64((1 << _POSITION_BITS) - 1)
        packed = (h & ~low) | np.arange(len(h), dtype=np.uint64)
        at = (_sliding_min(packed, length - GRAM + 1) & low).astype(np.int64)
        first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
        last = np.r_[first[1:] - 1, len(at) - 1]
        view = memoryview(data)
        whole = [
            xxhash.xxh3_64_intdigest(view[i:j])
            for i, j in zip((first + base).tolist(), (last + base + length).tolist(), strict=True)
        ]
        found.append((h[at[first]].view(np.int64), np.array(whole, np.uint64).view(np.int64), first + base, last + base))
    if not found:
        empty = np.empty(0, np.int64)
        return empty, empty, empty, empty
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from answerlens.llm import repeats, suffixes


def brute_force(rows, length):
    """Counts every window of every text."""
    texts = {d: (t or "").encode() for d, t in rows}
    count = Counter(b[i : i + length] for b in texts.values() for i in range(len(b) - length + 1))
    out = {}
    for d, b in texts.items():
        gone = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if count[b[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept = bytes(x for x, g in zip(b, gone) if not g)
        spans = len([s for s in bytes(gone).split(b"\0") if s])
        out[d] = (len(b), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def made_up_texts():
    r = random.Random(3)
    word = lambda: "".join(r.choice("abcdeé") for _ in range(r.randint(1, 7)))
    text = lambda n: " ".join(word() for _ in range(n))
    shared, line = text(60), text(45)
    rows = [text(r.randint(1, 200)) + shared[r.randint(0, 40) :] + text(r.randint(0, 80)) for _ in range(25)]
    rows += [text(40) + line + text(30) + line for _ in range(8)]
    rows += [rows[0], rows[0], None, "", "x", "ab" * 500, "a" * 199, "b" * 200, "b" * 200, "c" * 201]
    base = text(300).split(" ")
    for _ in range(10):
        copy = list(base)
        copy[r.randrange(len(copy))] = word()
        rows.append(" ".join(copy))
    return list(enumerate(rows))


@pytest.mark.parametrize("group_runs", [2000, 2])
def test_equals_counting_every_window(documents, monkeypatch, group_runs):
    monkeypatch.setattr(repeats, "GROUP_RUNS", group_runs)
    rows = made_up_texts()
    got = repeats.remove_repeats(documents(rows)).collect()
    want = brute_force(rows, 200)
    assert {r.doc_id: (r.n_bytes, r.n_removed, len(r.removed), r.kept_sha256) for r in got} == want
    assert len(got) == len(rows)


def test_empty_table(documents):
    assert repeats.remove_repeats(documents([])).collect() == []


def test_suffix_order_equals_plain_sorting():
    r = np.random.default_rng(0)
    for _ in range(500):
        x = r.integers(1, r.integers(2, 6), r.integers(0, 60))
        assert suffixes.suffix_order(x).tolist() == sorted(range(len(x)), key=lambda i: x[i:].tolist())

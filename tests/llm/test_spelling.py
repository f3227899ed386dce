"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

from answerlens.llm.spelling import spelling_variants, word_counts


def one_edit(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)) :] == b[i + (len(b) >= len(a)) :]


def expected(texts):
    found = Counter(w for t in texts if t for w in re.findall("[a-zÀ-ÿ]{7,}", re.sub("[A-Z]", lambda m: m[0].lower(), t)))
    found = {w: n for w, n in found.items() if n >= 2}
    forms, near = {}, {}
    for w, n in found.items():
        near[w] = [v for v in found if one_edit(w, v)]
        best = min(near[w], key=lambda v: (-found[v], v), default=None)
        forms[w] = best if best and found[best] >= 10 * n else None
    rows = set()
    for w, n in found.items():
        root = w
        while forms[root]:
            root = forms[root]
        rows.add((w, forms[w], root, n, len(near[w]), found.get(forms[w])))
    return rows


def random_texts():
    rng = random.Random(5)
    words = ["".join(rng.choices("abÄé", k=rng.randint(6, 10))) for _ in range(150)]
    for w in words[:100]:
        at = rng.randrange(len(w))
        words.append(w[:at] + rng.choice(["", "a", "ab", "É"]) + w[at + rng.randint(0, 1) :])
    return [" ".join(w for w in words for _ in range(rng.choice([0, 1, 2, 30]))) for _ in range(3)]


def test_equals_comparing_all_pairs(spark, documents):
    # A chain of forms: each spelling is ten times as common as the one before it.
    chain = " ".join(["lettersets"] * 2 + ["bettersets"] * 20 + ["Bettergets"] * 200 + ["bettergetz"] * 2000)
    texts = [*random_texts(), chain, None, "", "123 --", "x" * 100_000, "x" * 100_000, "y" + "x" * 99_999]
    rows = {tuple(r) for r in spelling_variants(documents(list(enumerate(texts)))).collect()}
    assert rows == expected(texts)
    assert ("lettersets", "bettersets", "bettergetz", 2, 1, 20) in rows


def test_repeated_documents_count_each_time_and_no_document_gives_no_word(spark, documents):
    assert [tuple(r) for r in word_counts(documents([(1, "Ölfarbe"), (1, "Ölfarbe")])).collect()] == [("Ölfarbe", 2)]
    assert spelling_variants(documents([(1, None)])).collect() == []

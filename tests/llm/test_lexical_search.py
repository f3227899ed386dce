"""Ranked search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

import pytest

from answerlens.llm import lexical_search
from answerlens.llm.lexical_search import best_documents

TERM = r"[0-9a-z\x80-\U0010FFFF]+"


def terms(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(documents, queries, k=20):
    counted = [(d, Counter(terms(t))) for d, t in documents]
    counted = [(d, c, c.total()) for d, c in counted if c]
    n, total = len(counted), sum(size for *_, size in counted)
    df = Counter(t for _, c, _ in counted for t in c)
    rows = []
    for item, text in queries:
        scores = []
        for d, c, size in counted:
            m = 75 + 25 * size * n // total
            score = 0
            for t in terms(text):
                w = math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                score += w * (10**9 * c[t] // (1000 * c[t] + 12 * m))
            if score > 0:
                scores.append((-score, d))
        rows += [(item, rank, d, -s) for rank, (s, d) in enumerate(sorted(scores)[:k], 1)]
    return rows


def texts(rng, n, size):
    words = [f"w{i}" for i in range(40)] + ["Éa", "éa", "7"]
    return [" ".join(min(rng.choices(words, k=2)) for _ in range(rng.randint(1, size))) for _ in range(n)]


@pytest.mark.parametrize("batch, a_pass, indexed", [(10_000, 2_000, 1_000_000), (7, 3, 5)])
def test_equals_scoring_all_documents(spark, documents, monkeypatch, batch, a_pass, indexed):
    monkeypatch.setattr(lexical_search, "QUERIES_A_PASS", a_pass)
    monkeypatch.setattr(lexical_search, "INDEXED_TERMS", indexed)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    rng = random.Random(batch)
    docs = [*texts(rng, 300, 60), *["w1 w2 w3"] * 30, None, "", "--", "w5 " * 50_000]
    rng.shuffle(docs)
    docs = list(enumerate(docs))
    asked = list(enumerate([*texts(rng, 12, 12), "w1 W1 w2", "unknown", "", None]))
    given = spark.createDataFrame([*asked, asked[0]], "item_id int, text string")
    try:
        got = [tuple(r) for r in best_documents(documents(docs), given).collect()]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(got) == expected(docs, asked)


def test_nothing_to_search(spark, documents):
    asked = spark.createDataFrame([(1, "a b")], "item_id int, text string")
    assert best_documents(documents([]), asked).collect() == []
    assert best_documents(documents([(1, "a"), (None, "a")]), asked.limit(0)).collect() == []
    assert best_documents(documents([(1, None)]), asked).collect() == []

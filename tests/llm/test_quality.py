import random

import numpy as np

from answerlens.llm import quality


def made_up_rows(n=1500, seed=2):
    r = random.Random(seed)
    words = ["".join(r.choice("abcdefgh") for _ in range(5)) for _ in range(400)]
    rows, labels = [], []
    for i in range(n):
        text = r.choices(words, k=r.choice([20, 100, 400]))
        kind = i % 6
        if kind == 0:  # made-up rude words stand for toxic text
            for _ in range(3):
                text[r.randrange(len(text))] = r.choice(["grubnik", "zorfle"])
        if kind == 1:
            text = [w + "$$$" for w in text]
        if kind == 2 and i % 5 == 2:
            text = [w for w in text[:20] for _ in range(15)]
        good = not (kind < 2 or (kind == 2 and i % 5 == 2))
        rows.append((i, " ".join(text)))
        labels.append((i, int(good or kind == 0), int(kind == 0), good))
    return rows, labels


def test_unwanted_kinds_go_and_clean_documents_stay(spark, documents):
    rows, labels = made_up_rows()
    given = spark.createDataFrame([x[:3] for x in labels if x[0] % 2], "doc_id bigint, quality int, toxic int")
    given = given.union(spark.createDataFrame([x[:3] for x in labels if x[0] % 4 == 0], given.schema))
    got = {r.doc_id: r.keep for r in quality.resample(documents(rows), given).collect()}
    held_out = [x for x in labels if x[0] % 4 == 2]
    assert np.mean([got[i] for i, *_, good in held_out if good]) > 0.97
    assert np.mean([not got[i] for i, *_, good in held_out if not good]) > 0.95


def test_unwanted_words_count_without_labelled_examples(spark, documents):
    rows, labels = made_up_rows()
    given = spark.createDataFrame([x[:3] for x in labels if x[0] % 6 and x[0] % 4], "doc_id bigint, quality int, toxic int")
    got = {r.doc_id: r for r in quality.resample(documents(rows), given).collect()}
    rude = [got[i] for i, _, toxic, _ in labels if toxic]
    clean = [got[i] for i, *_, good in labels if good]
    assert all(r.log_weight < -1 for r in rude) and np.mean([r.keep for r in rude]) < 0.05
    assert np.mean([r.keep for r in clean]) > 0.97


def test_odd_rows_and_missing_labels(spark, documents):
    rows = [(1, None), (2, ""), (3, "a"), (3, "a"), (None, "x y"), (5, "long " * 50_000)]
    labels = spark.createDataFrame([(1, None, 0), (None, 1, 0), (99, 1, 0)], "doc_id bigint, quality int, toxic int")
    for given in (labels, labels.limit(0)):
        got = quality.resample(documents(rows), given).collect()
        assert len(got) == 6 and all(r.keep and r.log_weight == 0 for r in got)
    assert quality.resample(documents([]), labels).collect() == []


def test_kth_largest_equals_sorting(spark):
    r = random.Random(0)
    values = [r.gauss(0, 1) ** 5 for _ in range(3000)] + [1.5] * 50
    frame = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 2, 700, 3050):
        assert quality._kth_largest(frame, "v", k) == sorted(values, reverse=True)[k - 1]

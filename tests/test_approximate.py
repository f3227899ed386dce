"""Approximate reports against exact brute-force values over the same rows."""

import pytest
from pyspark.sql import functions as F
from answerlens.operators import model


def test_binned_auc_close_to_exact(spark):
    rows = spark.range(20000).selectExpr(
        "CAST(id % 2 AS INT) AS label",
        "1 / (1 + exp(-(CAST(id % 2 AS DOUBLE) - 0.5 + (rand(7) - 0.5) * 3))) AS probability",
    ).withColumn("prediction", (F.col("probability") > 0.5).cast("int"))
    exact = model.roc_auc(rows, bins=0).first()["auc"]
    binned = model.roc_auc(rows, bins=1000).first()["auc"]
    pairs = [(r["probability"], r["label"]) for r in rows.collect()]
    pos = sorted(p for p, y in pairs if y == 1)
    neg = sorted(p for p, y in pairs if y == 0)
    import bisect

    wins = sum(bisect.bisect_left(neg, p) + 0.5 * (bisect.bisect_right(neg, p) - bisect.bisect_left(neg, p)) for p in pos)
    assert exact == pytest.approx(wins / (len(pos) * len(neg)), abs=1e-9)
    assert abs(binned - exact) <= 0.01

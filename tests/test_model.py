"""The acceptance model against hand-computed values and an independent NumPy fit."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from answerlens import queries as q
from answerlens.operators import model
from answerlens.schemas import MODEL_FEATURES


def test_split_is_a_hash_of_the_keys(spark):
    df = spark.createDataFrame([("demo", 11)], "site_id string, AnswerId int")
    row = df.select(
        F.conv(F.substring(F.md5(F.lit("42:demo:11")), 1, 8), 16, 10).cast("bigint").alias("h"),
        model.split_flag().alias("is_train"),
    ).first()
    assert row["h"] == 3841886697
    assert row["is_train"] is False


def test_split_does_not_depend_on_partitioning(spark):
    df = spark.range(2000).selectExpr("'s' AS site_id", "CAST(id AS INT) AS AnswerId")
    a = {tuple(r) for r in model.train_test_split(df.repartition(7)).collect()}
    b = {tuple(r) for r in model.train_test_split(df.coalesce(1)).collect()}
    assert a == b
    share = sum(1 for r in a if r[2]) / len(a)
    assert 0.75 < share < 0.85


def _scored(spark, pairs):
    return spark.createDataFrame(
        [(p, label, int(p > 0.5)) for p, label in pairs], "probability double, label int, prediction int"
    )


def test_auc_counts_ties_half(spark):
    pairs = [(0.9, 1), (0.8, 0), (0.6, 1), (0.6, 0), (0.5, 1), (0.1, 0)]
    row = model.roc_auc(_scored(spark, pairs)).first()
    assert row["auc"] == pytest.approx(5.5 / 9)
    assert (row["positives"], row["negatives"]) == (3, 3)
    c = model.confusion_counts(_scored(spark, pairs)).first()
    assert (c["tn"], c["fp"], c["fn"], c["tp"]) == (1, 2, 1, 2)


def test_auc_is_null_with_one_class(spark):
    row = model.roc_auc(_scored(spark, [(0.3, 1), (0.6, 1)])).first()
    assert row["auc"] is None and row["negatives"] == 0


def _rows_with_constant(spark, n=40):
    data = []
    for i in range(n):
        values = [float(i), 5.0] + [float((i * (k + 3)) % 7) for k in range(len(MODEL_FEATURES) - 2)]
        data.append(("s", i, i % 2, i % 5 != 0, *values))
    ddl = "site_id string, AnswerId int, label int, is_train boolean, " + ", ".join(
        f"{c} double" for c in MODEL_FEATURES
    )
    return spark.createDataFrame(data, ddl)


def test_scaler_uses_training_rows_and_constant_scales_to_zero(spark):
    rows = _rows_with_constant(spark)
    stats = {r["feature"]: r for r in model.scaler_statistics(rows).collect()}
    train_x = [float(i) for i in range(40) if i % 5 != 0]
    assert stats["Score"]["mean"] == pytest.approx(np.mean(train_x))
    assert stats["Score"]["sd"] == pytest.approx(np.std(train_x, ddof=1))
    assert stats["BodyLength"]["sd"] == 0.0
    scaled = model.scaled_features(rows).collect()
    assert all(r["scaled"][1] == 0.0 for r in scaled)


def test_correlation_with_constant_is_null(spark):
    scaled = model.scaled_features(_rows_with_constant(spark))
    corr = {(r["feature_a"], r["feature_b"]): r["corr"] for r in model.feature_correlation(scaled).collect()}
    assert len(corr) == 100
    assert corr[("BodyLength", "BodyLength")] == 1.0
    assert corr[("Score", "BodyLength")] is None
    assert corr[("Score", "CommentCount")] == pytest.approx(corr[("CommentCount", "Score")])


def test_correlation_with_constant_is_null_over_uneven_partitions(spark):
    rows = _rows_with_constant(spark, 1100).withColumn("BodyLength", F.lit(0.1))
    scaled = model.scaled_features(rows.repartitionByRange(4, F.col("AnswerId") * F.col("AnswerId")))
    corr = {(r["feature_a"], r["feature_b"]): r["corr"] for r in model.feature_correlation(scaled).collect()}
    assert corr[("Score", "BodyLength")] is None


def test_binned_auc_is_close_to_the_exact_one(spark):
    r = np.random.default_rng(0)
    pairs = [(float(p), int(r.random() < p)) for p in r.random(1999) ** 3]
    exact, binned = (model.roc_auc(_scored(spark, pairs), bins=b).first() for b in (0, 50))
    assert binned["auc"] == pytest.approx(exact["auc"], abs=0.01) and binned["auc"] != exact["auc"]


def _newton_fit(x, y, iters=50):
    xb = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(xb.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xb @ w))
        grad = xb.T @ (y - p)
        hess = (xb * (p * (1 - p))[:, None]).T @ xb
        w += np.linalg.solve(hess, grad)
    return w


def test_fit_matches_independent_newton_solution(spark, sf0001):
    rows = model.prepared(q.model_input(spark, sf0001)).cache()
    fitted = model.fit_acceptance_model(rows)
    coef = {r["term"]: r["coefficient"] for r in model.model_coefficients(spark, fitted).collect()}
    train = model.scaled_features(rows).where("is_train").collect()
    x = np.array([r["scaled"] for r in train])
    y = np.array([r["label"] for r in train], dtype=float)
    w = _newton_fit(x, y)
    for i, name in enumerate(MODEL_FEATURES):
        assert coef[name] == pytest.approx(w[i], abs=1e-4)
    assert coef["intercept"] == pytest.approx(w[-1], abs=1e-4)


def test_single_class_training_set_fails(spark):
    rows = _rows_with_constant(spark).withColumn("label", F.lit(0))
    with pytest.raises(model.ModelFitError):
        model.fit_acceptance_model(rows)


def test_input_that_separates_some_rows_fails(spark):
    rows = _rows_with_constant(spark, 400).withColumn("label", F.when(F.rand(3) < 0.5, 1).otherwise(0))
    name = MODEL_FEATURES[2]
    rows = rows.withColumn(name, F.when((F.col("label") == 1) & (F.col("AnswerId") % 3 == 0), 1.0).otherwise(0.0)).checkpoint()
    with pytest.raises(model.ModelFitError):
        model.fit_acceptance_model(rows)


def test_reaching_the_iteration_limit_fails(spark, sf0001):
    with pytest.raises(model.ModelFitError, match="converge"):
        model.fit_acceptance_model(model.prepared(q.model_input(spark, sf0001)), max_iter=2)


def test_model_report_sections(spark, sf0001, scratch_dir):
    report = q.model_report(spark, sf0001, out_dir=scratch_dir + "/report")
    sections = {}
    for r in report.collect():
        sections.setdefault(r["section"], {})[r["name"]] = r["value"]
    assert len(sections["feature"]) == 10 and len(sections["coefficient"]) == 11
    assert len(sections["correlation"]) == 100
    conf = sections["confusion"]
    assert sum(conf.values()) == sections["rows"]["test"]
    assert sections["metric"]["positives"] + sections["metric"]["negatives"] == sections["rows"]["test"]

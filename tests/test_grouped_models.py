"""Models fitted together against fitting each alone, and the hold-out comparison."""

import random

import pytest
from pyspark.sql import functions as F

from answerlens import queries as q
from answerlens.operators import grouped_models, holdout, model
from answerlens.schemas import MODEL_FEATURES, FeatureSpec


def prepared_rows(spark):
    """Made-up sites, four of them without a unique estimate."""
    rng, rows = random.Random(4), []
    for site in ("plain", "large", "constant", "one label", "separated", "partly separated", "dependent", "no test label"):
        for i in range(900 if site == "large" else 260):
            x = [rng.gauss(3, 2) for _ in MODEL_FEATURES]
            label = int(rng.random() < 1 / (1 + 2.7 ** -(x[0] - x[1] / 2 - 1)))
            if site == "constant":
                x[4] = 7.0
            elif site == "one label":
                label = 0
            elif site == "separated":
                label = int(x[2] > 3)
            elif site == "partly separated":
                x[3] = float(label and i % 9 == 0)
            elif site == "dependent":
                x[5] = x[6] * 2 + 1
            train = i % 4 != 0
            if site == "no test label" and not train:
                label = 1
            rows.append((site, i, label, train, *x))
    inputs = ", ".join(f"{c} double" for c in MODEL_FEATURES)
    return spark.createDataFrame(rows, f"site_id string, AnswerId int, label int, is_train boolean, {inputs}").cache()


def auc_alone(rows):
    try:
        fitted = model.fit_acceptance_model(rows)
    except model.ModelFitError:
        return None
    return model.roc_auc(model.score_answers(fitted, rows)).first()["auc"]


def test_each_site_equals_fitting_it_alone(spark):
    rows = prepared_rows(spark)
    got = {r.site_id: r for r in grouped_models.site_models(rows).collect()}
    for site in ("plain", "large", "constant", "one label", "separated", "partly separated", "no test label"):
        assert got[site].site_auc == pytest.approx(auc_alone(rows.where(F.col("site_id") == site)), abs=1e-9), site
    without = {s for s, r in got.items() if r.site_auc is None}
    assert without == {"one label", "separated", "partly separated", "dependent", "no test label"}
    pooled = model.score_answers(model.fit_acceptance_model(rows), rows)
    expected = model.roc_auc(pooled.where("site_id = 'separated'")).first()["auc"]
    assert got["separated"].pooled_auc == pytest.approx(expected, abs=1e-9)
    assert (got["large"].train_rows, got["large"].test_rows) == (675, 225)
    assert got["one label"].pooled_auc is None
    assert grouped_models.site_models(rows.limit(0)).collect() == []


def test_auc_by_key_counts_ties_half(spark):
    rng = random.Random(1)
    rows = [(rng.choice("ab"), rng.randint(0, 1), rng.choice([0.0, 0.5, 0.500001, 1.0, rng.random()])) for _ in range(400)]
    scored = spark.createDataFrame(rows, "k string, label int, probability double")
    for key, auc in grouped_models.auc_each(scored, "k").collect():
        up, down = ([p for k, y, p in rows if k == key and y == label] for label in (1, 0))
        assert auc == pytest.approx(sum((a > b) + (a == b) / 2 for a in up for b in down) / len(up) / len(down))


@pytest.mark.parametrize("share", ["0.8", "0.01", "1"])
def test_quantile_equals_sorting(spark, share):
    rng = random.Random(2)
    for values in ([5], [3] * 10, [rng.choice([-7, 10**13, rng.randrange(10**12)]) for _ in range(501)]):
        rows = spark.createDataFrame([(v,) for v in [*values, None]], "v bigint")
        cut = holdout.exact_quantile(rows, "v", share)
        assert cut == min(c for c in values if sum(v <= c for v in values) >= float(share) * len(values))
    assert holdout.exact_quantile(rows.limit(0), "v", share) is None


def test_holdout_by_answer_is_the_acceptance_model(spark, sf001):
    got = {r.split: r for r in q.holdout_comparison(spark, sf001).collect()}
    split = {r.is_train: r["count"] for r in q.train_test_split(spark, sf001).groupBy("is_train").count().collect()}
    assert (got["answer"].train_rows, got["answer"].test_rows) == (split[True], split[False])
    assert got["answer"].auc == pytest.approx(q.roc_auc(spark, sf001).first()["auc"], abs=1e-6)
    total = split[True] + split[False]
    assert set(got) == {"answer", "question", "time"} and got["time"].train_rows >= 0.8 * total


def test_own_description_with_the_defaults_gives_the_acceptance_model(spark, sf001):
    got = {r.term: r.value for r in q.upvoted_answer_model(spark, sf001, FeatureSpec()).collect()}
    expected = {r.term: r.coefficient for r in q.train_acceptance_model(spark, sf001).collect()}
    expected["auc"] = q.roc_auc(spark, sf001).first()["auc"]
    assert got == pytest.approx(expected, abs=1e-6)
    assert [r.term for r in q.upvoted_answer_model(spark, sf001).collect()] == [*q.UPVOTED.inputs, "intercept", "auc"]


def test_names_that_clash_or_are_unknown():
    # UpVotes is a column of the answer's author, Upvotes the counted votes.
    assert q.UPVOTED.column("Upvotes").lower() != "upvotes" and q.UPVOTED.column("UpVotes") == "UpVotes"
    with pytest.raises(ValueError, match="Nope"):
        FeatureSpec(inputs=("Nope",)).input_columns
    with pytest.raises(ValueError, match="Age"):
        FeatureSpec(badges=("Age",)).columns

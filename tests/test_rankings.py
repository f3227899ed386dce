"""Rankings of answers and the weight of inputs against plain computations. All rows are made up."""

import math
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from answerlens import queries as q
from answerlens.operators import importance, model, rankings
from answerlens.operators.feature_sql import SITE_INPUT_PROFILE_SQL
from answerlens.schemas import MODEL_FEATURES
from oracle import duck_rows


@pytest.fixture(scope="module")
def answers(spark):
    """Model inputs of two sites, with repeated answers, ties and a constant input."""
    rng, rows = random.Random(8), []
    for site in ("a", "b"):
        for n in range(500):
            x = [rng.randint(0, 6) for _ in MODEL_FEATURES]
            x[6] = 3
            accepted = int(rng.random() < 1 / (1 + 2.7 ** (2 + x[1] / 2 - x[0])))
            rows.append((site, n, rng.randint(1, 120), rng.randint(1, 50), accepted, *x))
        rows += [rows[-1], (*rows[-1][:2], 7, *rows[-1][3:5], *[3] * 10)]
    inputs = ", ".join(f"{c} int" for c in MODEL_FEATURES)
    schema = f"site_id string, AnswerId int, ParentId int, AnswerCreationDate bigint, AcceptedByOriginator int, {inputs}"
    return spark.createDataFrame(rows, schema).cache()


def chances(fitted, rows):
    scored = fitted.transform(rows).withColumn("chance", vector_to_array("probability")[1])
    return scored.select("site_id", "ParentId", "AnswerId", "label", "chance", "Score", "AnswerCreationDate").collect()


def test_pending_answers_by_chance(spark, answers):
    rows = model.with_label(answers).withColumn("is_train", model.split_flag())
    opened = spark.createDataFrame([(s, n) for s in "ab" for n in range(1, 100)] + [("a", 5)], "site_id string, QuestionId int")
    best, held, accepted = {}, defaultdict(set), set()
    for r in chances(model.fit_acceptance_model(rows), rows):
        best[r.site_id, r.AnswerId] = max(r.chance, best.get((r.site_id, r.AnswerId), 0))
        held[r.site_id, r.ParentId].add(r.AnswerId)
        if r.label:
            accepted.add((r.site_id, r.ParentId))
    expected = {}
    for (site, question), ids in held.items():
        if question < 100 and (site, question) not in accepted:
            order = sorted(ids, key=lambda a: (-best[site, a], a))
            expected.update({(site, question, a): (place, best[site, a]) for place, a in enumerate(order, 1)})
    got = {tuple(r[:3]): (r.rank, r.probability) for r in rankings.pending_answers(rows, opened).collect()}
    assert got.keys() == expected.keys() and len(got) > 50
    assert all(got[k][0] == expected[k][0] and got[k][1] == pytest.approx(expected[k][1]) for k in got)


def test_place_of_the_accepted_answer(spark, answers):
    rows = model.with_label(answers).withColumn("is_train", model.split_flag(unit="ParentId"))
    scored = chances(model.fit_acceptance_model(rows), rows.where("not is_train"))
    measures = {"model": lambda r: r.chance, "score": lambda r: r.Score, "oldest": lambda r: -r.AnswerCreationDate}
    got = {r.ranker: tuple(r)[1:] for r in rankings.best_answer_ranking(answers).collect()}
    for ranker, value in measures.items():
        questions = defaultdict(dict)
        for r in scored:
            held = questions[r.site_id, r.ParentId]
            known = held.get(r.AnswerId, (-math.inf, 0))
            held[r.AnswerId] = (max(value(r), known[0]), max(r.label, known[1]))
        places = []
        for held in questions.values():
            order = [held[a][1] for a in sorted(held, key=lambda a: (-held[a][0], a))]
            if 0 < sum(order) < len(order):
                places.append(order.index(1) + 1)
        assert got[ranker] == pytest.approx((len(places), np.mean([p == 1 for p in places]), np.mean([1 / p for p in places])))
    unlabelled = rankings.best_answer_ranking(answers.withColumn("AcceptedByOriginator", F.lit(0))).collect()
    assert sorted(tuple(r) for r in unlabelled) == [(n, 0, None, None) for n in ("model", "oldest", "score")]


def test_certainty_and_weight_of_each_input(spark, answers):
    rows = model.prepared(answers).cache()
    got = {r.term: r for r in importance.input_importance(rows).collect()}
    assert set(got) == set(MODEL_FEATURES)
    fitted = model.fit_acceptance_model(rows)
    train = fitted.transform(rows.where("is_train")).select(vector_to_array("scaled").alias("x"), vector_to_array("probability")[1].alias("p"))
    train = train.collect()
    x = np.array([[1.0, *r.x] for r in train])
    p = np.array([r.p for r in train])
    used = [i for i in range(11) if i != 7]
    errors = np.sqrt(np.diag(np.linalg.inv((x.T * (p * (1 - p)) @ x)[np.ix_(used, used)])))
    for at, error in zip(used[1:], errors[1:], strict=True):
        r = got[MODEL_FEATURES[at - 1]]
        assert r.std_error == pytest.approx(error, rel=1e-6)
        assert r.p_value == pytest.approx(math.erfc(abs(r.coefficient) / error / math.sqrt(2)), abs=1e-9)
    full = model.roc_auc(model.score_answers(fitted, rows)).first()["auc"]
    constant = got[MODEL_FEATURES[6]]
    assert (constant.coefficient, constant.std_error, constant.p_value) == (0, None, None)
    assert constant.auc_without == pytest.approx(full, abs=1e-9)
    others = MODEL_FEATURES[1:]
    alone = model.roc_auc(model.score_answers(model.fit_acceptance_model(rows, features=others), rows)).first()["auc"]
    assert got[MODEL_FEATURES[0]].auc_without == pytest.approx(alone, abs=1e-9)


def test_input_profile_matches_sql(spark, sf0001, data_root):
    for tables in (sf0001, os.path.join(data_root, "odd")):
        found = q.site_input_profile(spark, tables)
        columns, rows = duck_rows(tables, SITE_INPUT_PROFILE_SQL)
        assert found.columns == columns
        got = {tuple(r)[:2]: tuple(r)[2:] for r in found.collect()}
        assert len(got) == len(rows) and got == {r[:2]: pytest.approx(r[2:]) for r in rows}

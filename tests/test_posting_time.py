"""What was known when an answer was posted, against counting row by row. All rows are made up."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from answerlens.operators import model, posting_time
from test_duplicates import FACTS

DAY = posting_time.DAY


def text(millis):
    return dt.datetime.fromtimestamp(millis / 1000, dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.000")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)

    def date():
        return DAY * rng.randint(100, 106) + 1000 * rng.choice([0, 1, 50_000, 86_399])

    facts = [(s, n, rng.randint(1, 9), 1, None, date(), 0, 0, 1, 1, rng.choice([None, 5]), 0, 0) for s in "ab" for n in range(8)]
    for site in "ab":
        for n in range(100, 220):
            facts.append((site, n, rng.randint(20, 110), 2, rng.randint(1, 12), date(), 0, 0, n % 7, rng.choice([1, 1, 1, 2, 3]), None, 0, 0))
    users = [(s, u, date()) for s in "ab" for u in (1, 1, 2)]
    votes = [(s, rng.randint(20, 110), rng.choice([1, 1, 2]), rng.choice([text(date()), "", "n/a"])) for s in "ab" for _ in range(80)]
    names = ["Explainer", "Nice Question", "explainer", "Refiner"]
    badges = [(s, rng.randint(1, 3), rng.choice(names), rng.choice([text(date()), "x"])) for s in "ab" for _ in range(60)]
    return facts, users, votes, badges


def plain(facts, users, votes, badges):
    millis = {text(DAY * d + 1000 * s): DAY * d + 1000 * s for d in range(100, 107) for s in (0, 1, 50_000, 86_399)}
    answers = [f for f in facts if f[3] == 2]
    accepted_on = {}
    for site, post, kind, at in votes:
        if kind == 1 and at in millis:
            accepted_on.setdefault((site, post), []).append(millis[at] // DAY)
    for site, line, post, _, parent, t, _, _, length, owner, *_ in answers:
        before = [a for a in answers if a[0] == site and a[5] < t]
        own = [a for a in before if a[9] == owner]
        asked = [f[5] for f in facts if f[0] == site and f[3] == 1 and f[2] == parent]
        earned = [b[2] for b in badges if b[:2] == (site, owner) and b[3] in millis and millis[b[3]] < t]
        yield (
            site, line, post, t, length, t - min(asked) if asked else 0,
            sum(a[4] == parent for a in before), len(own),
            sum(any(day < t // DAY for day in accepted_on.get((site, a[2]), [])) for a in own),
            min((u[2] for u in users if u[:2] == (site, owner)), default=None),
            earned.count("Explainer"), earned.count("Nice Question"),
            sum(v[:3] == (site, post, 1) for v in votes),
        )


def test_only_what_came_before_counts(spark, rows):
    schemas = (
        FACTS,
        "site_id string, UserId int, UserCreationDate bigint",
        "site_id string, VotePostId int, VoteTypeId int, VoteDate string",
        "site_id string, BadgeUserId int, Name string, BadgeDate string",
    )
    frames = [spark.createDataFrame(r, schema) for r, schema in zip(rows, schemas, strict=True)]
    got = posting_time.features_at_posting(*frames)
    expected = sorted(plain(*rows))
    assert sorted(tuple(r) for r in got.collect()) == expected
    assert max(r[8] for r in expected) > 5  # acceptances were counted at all
    assert posting_time.features_at_posting(*(f.limit(0) for f in frames)).collect() == []


def test_model_equals_a_plain_fit(spark):
    rng = random.Random(2)
    inputs = ", ".join(f"{c} bigint" for c in posting_time.INPUTS)
    made = []
    for _ in range(600):
        x = [rng.randint(0, 9) for _ in posting_time.INPUTS]
        x[3] = 4
        made.append((rng.randint(1, 40), int(rng.random() < 1 / (1 + 2.7 ** (x[1] - 0.5 * x[0]))), *x))
    rows = spark.createDataFrame(made, f"AnswerCreationDate bigint, AcceptedByOriginator int, {inputs}")
    got = {r.term: r.value for r in posting_time.posting_time_model(rows).collect()}
    dates = sorted(r[0] for r in made)
    split = rows.withColumn("is_train", F.col("AnswerCreationDate") <= dates[479]).withColumn("label", F.col("AcceptedByOriginator"))
    split = split.withColumn("site_id", F.lit("a")).withColumn("AnswerId", F.lit(1))
    fitted = model.fit_acceptance_model(split, features=posting_time.INPUTS)
    expected = {r.term: r.coefficient for r in model.model_coefficients(spark, fitted, posting_time.INPUTS).collect()}
    expected["auc"] = model.roc_auc(model.score_answers(fitted, split)).first()["auc"]
    assert got == pytest.approx(expected, abs=1e-6)
    assert got["author_answers"] == 0
    one_label = posting_time.posting_time_model(rows.withColumn("AcceptedByOriginator", F.lit(0))).collect()
    assert len(one_label) == 10 and all(r.value is None for r in one_label)

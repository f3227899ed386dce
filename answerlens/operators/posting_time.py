"""What was known about an answer when it was posted, and a model that uses nothing else.

Scores, comments and badges as they stand in a dump include what came after an
answer was accepted, even because of it. Here only what lies before the answer
counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from answerlens.functions.columns import epoch_millis_sql
from answerlens.operators.aggregates import selected_badges
from answerlens.operators.answers import answer_rows
from answerlens.operators.grouped_models import auc_each, fit_each, probability, standardised
from answerlens.operators.holdout import exact_quantile
from answerlens.plans.joins import bounded_broadcast
from answerlens.schemas import TEXT, Field, badge_column
from answerlens.storage import saved, stable

#: Dates of votes and badges, read as text: a line without a valid one still counts for the label.
VOTE_DATE = Field("CreationDate", "VoteDate", TEXT)
BADGE_DATE = Field("Date", "BadgeDate", TEXT)

BADGES = ("Explainer", "Nice Question")
DAY = 86_400_000

INPUTS = (
    "BodyLength",
    "TimeSinceCreation",
    "question_answers",
    "author_answers",
    "author_accepted",
    "UserCreationDate",
    *(badge_column(name) for name in BADGES),
)


def _start_of_day(millis: str):
    return F.col(millis) - F.pmod(F.col(millis), F.lit(DAY))


def count_earlier(rows: DataFrame, events: DataFrame, key: str, at: str, counts: tuple[str, ...]) -> DataFrame:
    """``rows`` with ``counts``: sums over the events of the same site and ``key`` strictly before ``at``.

    ``events`` have ``site_id``, ``key``, ``at`` and any of ``counts``. They are
    summed up by day, and put in order within a day only, so no task has to
    sort all that a very busy author did.
    """
    both = rows.withColumn("_asks", F.lit(True)).unionByName(events, allowMissingColumns=True)
    both = saved(both.withColumn("_day", _start_of_day(at)), "dated-events")
    keys = ["site_id", key]
    earlier = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = both.groupBy(*keys, "_day").agg(*[F.sum(c).alias(c) for c in counts])
    days = days.select(*keys, "_day", *[F.sum(c).over(earlier).alias(f"_until_{c}") for c in counts])
    same_day = Window.partitionBy(*keys, "_day").orderBy(at).rangeBetween(Window.unboundedPreceding, -1)
    found = both.select("_asks", "_day", *rows.columns, *[F.sum(c).over(same_day).alias(f"_on_{c}") for c in counts])
    total = [(F.coalesce(f"_until_{c}", F.lit(0)) + F.coalesce(f"_on_{c}", F.lit(0))).alias(c) for c in counts]
    return found.where("_asks").join(days, [*keys, "_day"]).select(*rows.columns, *total)


def features_at_posting(facts: DataFrame, users: DataFrame, votes: DataFrame, badges: DataFrame) -> DataFrame:
    """One row per answer line with what was known at its date, and the label.

    ``facts`` are answers and questions; ``votes`` carry ``VOTE_DATE``,
    ``badges`` carry ``BADGE_DATE``. Votes only tell their day, so an acceptance
    is known from the next day on. Repeated lines count each time; votes and
    badges without a valid date count for nothing but the label.
    """
    answers = answer_rows(facts).select(
        "site_id", "line_no", "AnswerId", "ParentId", "OwnerUserId", "AnswerCreationDate", "BodyLength"
    )
    accepted = votes.where("VoteTypeId = 1").groupBy("site_id", F.col("VotePostId").alias("AnswerId")).agg(
        F.count(F.lit(1)).cast("int").alias("AcceptedByOriginator"),
        F.min(F.expr(epoch_millis_sql("VoteDate"))).alias("accepted_at"),
    )
    asked = facts.where("PostTypeId = 1").groupBy("site_id", F.col("Id").alias("ParentId")).agg(
        F.min("CreationDate").alias("asked_at")
    )
    joined = users.groupBy("site_id", F.col("UserId").alias("OwnerUserId")).agg(
        F.min("UserCreationDate").alias("UserCreationDate")
    )
    rows = (
        answers.join(accepted, ["site_id", "AnswerId"], "left")
        .join(asked, ["site_id", "ParentId"], "left")
        .join(joined, ["site_id", "OwnerUserId"], "left")
    )
    rows = saved(rows, "posted-answers")

    date = F.col("AnswerCreationDate")
    to_question = rows.select("site_id", "ParentId", date, F.lit(1).alias("question_answers"))
    rows = count_earlier(rows, to_question, "ParentId", "AnswerCreationDate", ("question_answers",))

    by_author = rows.select("site_id", "OwnerUserId", date, F.lit(1).alias("author_answers"))
    known = F.greatest(date, _start_of_day("accepted_at") + (DAY - 1))
    by_author = by_author.unionByName(
        rows.where("accepted_at is not null").select(
            "site_id", "OwnerUserId", known.alias("AnswerCreationDate"), F.lit(1).alias("author_accepted")
        ),
        allowMissingColumns=True,
    )
    earned = selected_badges(badges, BADGES).select(
        "site_id",
        F.col("BadgeUserId").alias("OwnerUserId"),
        F.expr(epoch_millis_sql("BadgeDate")).alias("AnswerCreationDate"),
        *[(F.col("Name") == name).cast("int").alias(badge_column(name)) for name in BADGES],
    )
    by_author = by_author.unionByName(earned.where("AnswerCreationDate is not null"), allowMissingColumns=True)
    counts = ("author_answers", "author_accepted", *(badge_column(name) for name in BADGES))
    return count_earlier(rows, by_author, "OwnerUserId", "AnswerCreationDate", counts).select(
        "site_id",
        "line_no",
        "AnswerId",
        "AnswerCreationDate",
        "BodyLength",
        F.coalesce(date - F.col("asked_at"), F.lit(0)).alias("TimeSinceCreation"),
        "question_answers",
        "author_answers",
        "author_accepted",
        "UserCreationDate",
        *[F.col(badge_column(name)).cast("int").alias(badge_column(name)) for name in BADGES],
        F.coalesce("AcceptedByOriginator", F.lit(0)).alias("AcceptedByOriginator"),
    )


def posting_time_model(features: DataFrame, share: str = "0.8") -> DataFrame:
    """``term, value``: coefficients on the standardised scale, intercept and the AUC on the latest answers.

    Trains on the earliest ``share`` of the answers. All values are NULL when
    the training rows give no unique estimate, and the AUC also when the test
    rows lack a label; a constant input has value 0.
    """
    rows = stable(features.fillna(0))
    cut = exact_quantile(rows, "AnswerCreationDate", share)
    split = rows.select(
        F.lit("posting").alias("model"),
        (F.col("AcceptedByOriginator") > 0).cast("int").alias("label"),
        (F.col("AnswerCreationDate") <= F.lit(cut)).alias("is_train"),
        *[F.col(c).cast("double").alias(c) for c in INPUTS],
    )
    scaled = saved(standardised(split, INPUTS), "model-rows")
    fitted = saved(fit_each(scaled, len(INPUTS)), "posting-model")
    scored = scaled.where("not is_train").join(bounded_broadcast(fitted), "model")
    auc = auc_each(scored.select("model", "label", probability().alias("probability")), "model").first()
    model = fitted.first()
    intercept, *coefficients = model["beta"] if model else [None] * (len(INPUTS) + 1)
    values = [*zip(INPUTS, coefficients, strict=True), ("intercept", intercept), ("auc", auc and auc["auc"])]
    return rows.sparkSession.createDataFrame(values, "term string, value double")

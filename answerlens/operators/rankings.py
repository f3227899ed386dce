"""Answers of a question in the order of their chance of acceptance."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from answerlens.operators.grouped_models import SCORE_BINS, fit_each, probability, standardised
from answerlens.operators.model import fit_acceptance_model, split_flag, with_label
from answerlens.plans.joins import bounded_broadcast
from answerlens.schemas import MODEL_FEATURES
from answerlens.storage import saved, stable

_BEFORE = (Window.unboundedPreceding, -1)


def pending_answers(rows: DataFrame, open_questions: DataFrame) -> DataFrame:
    """Answers to open questions that have no accepted one, ranked by their predicted chance of acceptance.

    ``rows`` are prepared model rows with ``ParentId``; the model is fitted on
    those of the training side and scores all. An answer with several rows
    counts with its greatest chance. Equal chances rank by answer id. Raises
    ``ModelFitError`` when the training rows give no unique estimate.
    """
    chance = vector_to_array("probability")[1].alias("probability")
    scored = fit_acceptance_model(rows).transform(rows).select("site_id", "ParentId", "AnswerId", chance)
    best = scored.groupBy("site_id", "AnswerId").agg(F.max("probability").alias("probability"))
    question = ["site_id", "ParentId"]
    pending = (
        rows.select(*question, "AnswerId")
        .distinct()
        .join(open_questions.select("site_id", F.col("QuestionId").alias("ParentId")), question, "left_semi")
        .join(rows.where("label = 1").select(*question), question, "left_anti")
        .join(best, ["site_id", "AnswerId"])
        .withColumn("bin", F.floor(F.col("probability") * SCORE_BINS))
    )
    # Ranked within narrow bins of chances, whose sizes are added up: no task sorts all answers of a question.
    pending = saved(pending, "pending-answers")
    above = Window.partitionBy(*question).orderBy(F.desc("bin")).rowsBetween(*_BEFORE)
    bins = pending.groupBy(*question, "bin").count()
    bins = bins.select(*question, "bin", F.coalesce(F.sum("count").over(above), F.lit(0)).alias("above"))
    within = F.row_number().over(Window.partitionBy(*question, "bin").orderBy(F.desc("probability"), "AnswerId"))
    return pending.withColumn("within", within).join(bins, [*question, "bin"]).select(
        "site_id",
        F.col("ParentId").alias("QuestionId"),
        "AnswerId",
        "probability",
        (F.col("above") + F.col("within")).cast("int").alias("rank"),
    )


def best_answer_ranking(model_rows: DataFrame) -> DataFrame:
    """How often the accepted answer comes first when ranked by the model, by score or by age.

    ``model_rows`` carry ``ParentId`` and ``AnswerCreationDate``. Whole
    questions are held out; those with both accepted and other answers count.
    ``mean_reciprocal_rank`` looks at the best-placed accepted answer. Equal
    values rank by answer id. Without any such question, and for the model
    without a unique estimate, both measures are NULL.
    """
    kept = ["site_id", "ParentId", "AnswerId", "label"]
    rows = stable(with_label(model_rows).select(*kept, "AnswerCreationDate", *MODEL_FEATURES))
    split = rows.select(
        F.lit("model").alias("model"), *kept, split_flag(unit="ParentId").alias("is_train"),
        *[F.col(c).cast("double").alias(c) for c in MODEL_FEATURES],
    )
    scaled = saved(standardised(split), "model-rows")
    by_model = scaled.where("not is_train").join(bounded_broadcast(fit_each(scaled)), "model")
    plain = {"score": F.col("Score"), "oldest": -F.col("AnswerCreationDate")}
    plain = F.explode(F.array(*[F.struct(F.lit(n).alias("ranker"), v.cast("double").alias("value")) for n, v in plain.items()]))
    ranked = rows.where(~split_flag(unit="ParentId")).select(*kept, plain.alias("by")).select(*kept, "by.*")
    ranked = ranked.unionByName(by_model.select(*kept, F.col("model").alias("ranker"), probability().alias("value")))

    question = ["ranker", "site_id", "ParentId"]
    place = F.struct(F.max("value").alias("value"), (-F.col("AnswerId").cast("bigint")).alias("id"))
    answers = saved(ranked.groupBy(*question, "AnswerId").agg(F.max("label").alias("label"), place.alias("place")), "ranked-answers")
    first = answers.groupBy(*question).agg(F.max(F.when(F.col("label") == 1, F.col("place"))).alias("first"), F.min("label").alias("least"))
    first = first.where("first is not null and least = 0").drop("least")
    ranks = answers.join(first, question).where("place >= first").groupBy(*question).agg(F.count(F.lit(1)).alias("rank"))
    found = ranks.groupBy("ranker").agg(
        F.count(F.lit(1)).alias("questions"),
        F.avg((F.col("rank") == 1).cast("double")).alias("first_share"),
        F.avg(1 / F.col("rank")).alias("mean_reciprocal_rank"),
    )
    names = rows.sparkSession.createDataFrame([(n,) for n in ("model", "score", "oldest")], "ranker string")
    # Without a model there are no ranks of its own, but as many questions as for the others.
    questions = F.coalesce(F.max("questions").over(Window.partitionBy(F.lit(0))), F.lit(0))
    return names.join(found, "ranker", "left").select("ranker", questions.alias("questions"), "first_share", "mean_reciprocal_rank")

"""Answers that a question can borrow from its duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answerlens.operators.answers import answer_rows
from answerlens.operators.components import connected_components
from answerlens.schemas import INT, Field
from answerlens.storage import saved

#: Attributes of a post link that tell duplicates, read beside the linking post.
LINK_ENDS = (Field("RelatedPostId", "RelatedPostId", INT, True), Field("LinkTypeId", "LinkTypeId", INT, True))
DUPLICATE = 3


def answers_from_duplicates(facts: DataFrame, votes: DataFrame, links: DataFrame) -> DataFrame:
    """Per question without an accepted answer, the best accepted one among its duplicates.

    ``facts`` are answers and questions, ``links`` post links with ``LINK_ENDS``.
    Duplicates of duplicates count, whichever of two questions links to the
    other. The best answer has the greatest score, then the smallest id.
    ``group_size`` counts the questions that belong together. Questions whose
    duplicates have no accepted answer either are left out.
    """
    questions = facts.where("PostTypeId = 1").select(F.struct("site_id", "Id").alias("node")).distinct()

    def end(post: str):
        return F.struct("site_id", F.col(post).alias("Id"))

    pairs = links.where((F.col("LinkTypeId") == DUPLICATE) & (F.col("LinkPostId") != F.col("RelatedPostId")))
    pairs = pairs.select(end("LinkPostId").alias("a"), end("RelatedPostId").alias("b")).distinct()
    for side in ("a", "b"):
        pairs = pairs.join(questions.withColumnRenamed("node", side), side, "left_semi")
    members = connected_components(pairs)

    accepted = votes.where("VoteTypeId = 1").select("site_id", F.col("VotePostId").alias("AnswerId")).distinct()
    rank = F.struct((-F.col("Score").cast("bigint")).alias("least"), "AnswerId", "ParentId", "Score")
    own = answer_rows(facts).join(accepted, ["site_id", "AnswerId"], "left_semi")
    own = own.groupBy(end("ParentId").alias("node")).agg(F.min(rank).alias("own"))
    members = saved(members.join(own, "node", "left"), "duplicate-questions")
    groups = members.groupBy("component").agg(F.min("own").alias("best"), F.count(F.lit(1)).alias("group_size"))
    return members.where("own is null").join(groups.where("best is not null"), "component").select(
        "node.site_id",
        F.col("node.Id").alias("QuestionId"),
        "best.AnswerId",
        F.col("best.ParentId").alias("AnsweredQuestionId"),
        "best.Score",
        "group_size",
    )

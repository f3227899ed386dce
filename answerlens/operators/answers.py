"""Answers, open questions and the link between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answerlens.functions.columns import answer_delay, word_count

ANSWER_COLUMNS = (
    "site_id",
    "line_no",
    "AnswerId",
    "ParentId",
    "AnswerCreationDate",
    "Score",
    "ViewCount",
    "BodyLength",
    "OwnerUserId",
    "CommentCount",
    "FavoriteCount",
)


def post_facts(posts: DataFrame) -> DataFrame:
    """Answers and questions with the body reduced to its word count.

    The narrow projection both sides of the answer-to-question join read.
    """
    return posts.where(F.col("PostTypeId").isin(1, 2)).select(
        "site_id",
        "line_no",
        "Id",
        "PostTypeId",
        "ParentId",
        "CreationDate",
        "Score",
        "ViewCount",
        word_count("Body").alias("BodyLength"),
        "OwnerUserId",
        "ClosedDate",
        "CommentCount",
        "FavoriteCount",
    )


def answer_rows(facts: DataFrame) -> DataFrame:
    """Answers from ``post_facts``: type-2 posts naming a parent, counts defaulted to 0."""
    zero = F.lit(0)
    return facts.where((F.col("PostTypeId") == 2) & F.col("ParentId").isNotNull()).select(
        "site_id",
        "line_no",
        F.col("Id").alias("AnswerId"),
        "ParentId",
        F.col("CreationDate").alias("AnswerCreationDate"),
        "Score",
        F.coalesce("ViewCount", zero).alias("ViewCount"),
        "BodyLength",
        "OwnerUserId",
        F.coalesce("CommentCount", zero).alias("CommentCount"),
        F.coalesce("FavoriteCount", zero).alias("FavoriteCount"),
    )


def answers(posts: DataFrame) -> DataFrame:
    """Valid type-2 posts that name a parent, with counts defaulted to 0 and
    the body reduced to its word count."""
    return answer_rows(post_facts(posts))


def open_questions(posts: DataFrame) -> DataFrame:
    """Valid questions (type 1) without a ClosedDate."""
    return posts.where((F.col("PostTypeId") == 1) & F.col("ClosedDate").isNull()).select(
        "site_id",
        "line_no",
        F.col("Id").alias("QuestionId"),
        F.col("CreationDate").alias("QuestionCreationDate"),
    )


def answers_with_question(
    answer_rows: DataFrame, questions: DataFrame, carried: tuple[str, ...] = ()
) -> DataFrame:
    """Each answer left-matched to its open parent question within its site.

    TimeSinceCreation is NULL when the parent is not an open question. A
    repeated question id repeats its answers, as an equi-join does. ``carried`` names further
    answer columns to keep.
    """
    q = questions.select("site_id", "QuestionId", "QuestionCreationDate")
    joined = answer_rows.join(
        q,
        (answer_rows["site_id"] == q["site_id"]) & (answer_rows["ParentId"] == q["QuestionId"]),
        "left",
    )
    return joined.select(
        answer_rows["site_id"],
        "AnswerId",
        "Score",
        "ViewCount",
        "BodyLength",
        "OwnerUserId",
        "CommentCount",
        "FavoriteCount",
        answer_delay(F.col("AnswerCreationDate"), F.col("QuestionCreationDate")).alias("TimeSinceCreation"),
        *carried,
    )


def orphan_answers(answer_rows: DataFrame, questions: DataFrame, posts: DataFrame) -> DataFrame:
    """Answers whose parent is no open question, with the reason.

    'closed' when a valid closed question has that id, else 'not_question'
    when any valid post has it, else 'missing'.
    """
    open_ids = questions.select("site_id", F.col("QuestionId").alias("ParentId"))
    orphans = answer_rows.join(open_ids, ["site_id", "ParentId"], "left_anti")
    parent_kind = posts.groupBy("site_id", F.col("Id").alias("ParentId")).agg(
        F.max((F.col("PostTypeId") == 1) & F.col("ClosedDate").isNotNull()).alias("closed")
    )
    reason = (
        F.when(F.col("closed"), F.lit("closed"))
        .when(F.col("closed").isNotNull(), F.lit("not_question"))
        .otherwise(F.lit("missing"))
    )
    return orphans.join(parent_kind, ["site_id", "ParentId"], "left").select(
        "site_id", "line_no", "AnswerId", "ParentId", reason.alias("reason")
    )

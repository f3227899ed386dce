"""The per-answer feature table and its intermediate steps.

The feature table has one row per answer line: the answer's own counts, the
delay since its open question, its comment score, outgoing links, vote
counts, and its author's profile with badge counts. ``answer_features`` is
the production plan; the step functions (``answers_with_comments`` and on)
expose the intermediate tables and give the same final rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answerlens.operators.aggregates import badge_counts, comment_scores, link_counts, vote_counts
from answerlens.schemas import ACCEPTANCE, FEATURE_COLUMNS, FeatureSpec

ANSWER_SIDE = (
    "site_id",
    "AnswerId",
    "Score",
    "ViewCount",
    "BodyLength",
    "OwnerUserId",
    "CommentCount",
    "FavoriteCount",
)
FEATURE_NAMES = tuple(c for c, _ in FEATURE_COLUMNS)


def user_profiles(users: DataFrame, badges: DataFrame, spec: FeatureSpec = ACCEPTANCE) -> DataFrame:
    """Every valid user line with its badge counts; Age and gaps are 0."""
    counts = badge_counts(badges, spec).withColumnRenamed("BadgeUserId", "UserId")
    joined = users.join(counts, ["site_id", "UserId"], "left")
    return joined.select(
        "site_id",
        "UserId",
        "Reputation",
        "UserCreationDate",
        F.coalesce("Age", F.lit(0)).alias("Age"),
        "AboutMeLength",
        "Views",
        "UpVotes",
        "DownVotes",
        *[F.coalesce(c, F.lit(0)).alias(c) for _, c in spec.badge_columns],
    )


def answers_with_comments(with_question: DataFrame, comments: DataFrame) -> DataFrame:
    """Adds SumCommentScore (NULL when the answer has no valid comment)."""
    scores = comment_scores(comments).withColumnRenamed("CommentScorePostId", "AnswerId")
    return with_question.join(scores, ["site_id", "AnswerId"], "left")


def answers_with_links(with_comments: DataFrame, links: DataFrame) -> DataFrame:
    """Adds LinksCount, the answer's outgoing link lines (NULL when none)."""
    counts = link_counts(links).withColumnRenamed("LinkPostId", "AnswerId")
    return with_comments.join(counts, ["site_id", "AnswerId"], "left")


def _fill_answer_side(df: DataFrame, spec: FeatureSpec = ACCEPTANCE) -> DataFrame:
    filled = ("TimeSinceCreation", "SumCommentScore", "LinksCount", *(c for _, c in spec.vote_columns))
    return df.select(
        *ANSWER_SIDE,
        *[F.coalesce(c, F.lit(0)).alias(c) for c in filled],
        *spec.carried,
    )


def answers_with_votes(with_links: DataFrame, votes: DataFrame) -> DataFrame:
    """Adds the three vote counts, then sets every missing delay, score and count to 0."""
    counts = vote_counts(votes).withColumnRenamed("VotePostId", "AnswerId")
    return _fill_answer_side(with_links.join(counts, ["site_id", "AnswerId"], "left"))


def post_activity(
    comments: DataFrame, links: DataFrame, votes: DataFrame, spec: FeatureSpec = ACCEPTANCE
) -> DataFrame:
    """Comment score, outgoing links and vote counts of every post, in one table.

    The three child tables are unioned and aggregated once by (site, post),
    so the answer side needs a single join instead of three.
    """
    none_int = F.lit(None).cast("int")
    c = comments.select(
        "site_id",
        F.col("CommentPostId").alias("PostId"),
        F.col("Score").cast("bigint").alias("comment_score"),
        F.lit(0).alias("link"),
        none_int.alias("vote_type"),
    )
    ln = links.select(
        "site_id",
        F.col("LinkPostId").alias("PostId"),
        F.lit(None).cast("bigint").alias("comment_score"),
        F.lit(1).alias("link"),
        none_int.alias("vote_type"),
    )
    v = votes.select(
        "site_id",
        F.col("VotePostId").alias("PostId"),
        F.lit(None).cast("bigint").alias("comment_score"),
        F.lit(0).alias("link"),
        F.col("VoteTypeId").alias("vote_type"),
    )
    return (
        c.unionByName(ln)
        .unionByName(v)
        .groupBy("site_id", "PostId")
        .agg(
            F.sum("comment_score").alias("SumCommentScore"),
            F.sum("link").cast("int").alias("LinksCount"),
            *[
                F.count_if(F.col("vote_type") == F.lit(t)).cast("int").alias(name)
                for t, name in spec.vote_columns
            ],
        )
    )


def answer_side(
    with_question: DataFrame,
    comments: DataFrame,
    links: DataFrame,
    votes: DataFrame,
    spec: FeatureSpec = ACCEPTANCE,
) -> DataFrame:
    """Answers with delay, comment score, link and vote counts, gaps 0.

    Same rows as ``answers_with_votes`` over the step-by-step joins.
    """
    activity = post_activity(comments, links, votes, spec).withColumnRenamed("PostId", "AnswerId")
    return _fill_answer_side(with_question.join(activity, ["site_id", "AnswerId"], "left"), spec)


def attach_profiles(answer_rows: DataFrame, profiles: DataFrame, spec: FeatureSpec = ACCEPTANCE) -> DataFrame:
    """Left-matches each answer to its author's profile; no fill, so an
    unknown author leaves all profile columns NULL."""
    p = profiles.withColumnRenamed("UserId", "ProfileUserId")
    joined = answer_rows.join(
        p,
        (answer_rows["site_id"] == p["site_id"]) & (answer_rows["OwnerUserId"] == p["ProfileUserId"]),
        "left",
    )
    cols = []
    for name in spec.columns:
        if name == "site_id":
            cols.append(answer_rows["site_id"])
        elif name == "UserId":
            cols.append(F.col("ProfileUserId").alias("UserId"))
        else:
            cols.append(F.col(name))
    return joined.select(*cols)


def model_input(features: DataFrame) -> DataFrame:
    """The feature table with every NULL numeric value set to 0."""
    return features.select(
        *[
            F.col(f.name) if f.name == "site_id" else F.coalesce(f.name, F.lit(0).cast(f.dataType)).alias(f.name)
            for f in features.schema
        ]
    )


def preview_features(features: DataFrame, rows: int = 20) -> DataFrame:
    """A fixed preview: the first ``rows`` rows in full column order, NULLs first."""
    return features.orderBy(*[F.col(c).asc_nulls_first() for c in FEATURE_NAMES]).limit(rows)


def site_answer_features(features: DataFrame, site: str) -> DataFrame:
    """One site's rows in the original 26-column layout (no site_id)."""
    return features.where(F.col("site_id") == F.lit(site)).select(*FEATURE_NAMES[1:])

"""Per-key count and sum tables built from the typed entity scans.

All aggregations are keyed by ``site_id`` plus an entity id: ids are only
unique within a site. They are plain ``groupBy``/``agg`` plans, so Spark
combines partial aggregates map-side before the shuffle and a hot key (one
very popular post or user) costs a fixed-size buffer, not a big group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answerlens.schemas import ACCEPTANCE, FEATURE_VOTE_TYPES, PROFILE_VOTE_TYPES, SELECTED_BADGES, FeatureSpec


def category_counts(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    categories: Sequence[tuple[object, str]],
) -> DataFrame:
    """One row per key present in ``df``; one int column per listed category.

    Each column counts the rows whose ``column`` equals that category, 0 when
    none; values outside the list are ignored but still give the key a row.
    With values ``x, y, x, q`` and categories ``y, x, z`` the counts are
    ``1, 2, 0``. One shuffle with fixed-size state, unlike a pivot.
    """
    counts = [
        F.count_if(F.col(column) == F.lit(value)).cast("int").alias(name)
        for value, name in categories
    ]
    return df.groupBy(*keys).agg(*counts)


def comment_scores(comments: DataFrame) -> DataFrame:
    """Sum of valid comment scores per post (any post type, repeats counted)."""
    return comments.groupBy("site_id", F.col("CommentPostId").alias("CommentScorePostId")).agg(
        F.sum("Score").cast("bigint").alias("SumCommentScore")
    )


def link_counts(links: DataFrame) -> DataFrame:
    """Number of outgoing link lines per post, any link type, repeats counted."""
    return links.groupBy("site_id", "LinkPostId").agg(F.count(F.lit(1)).cast("int").alias("LinksCount"))


def vote_counts(votes: DataFrame) -> DataFrame:
    """Accepting (1), offensive (4) and favourite (5) votes per voted post."""
    return category_counts(votes, ["site_id", "VotePostId"], "VoteTypeId", FEATURE_VOTE_TYPES)


def post_vote_profile(votes: DataFrame) -> DataFrame:
    """Up, down, accept, favourite and deletion vote counts per voted post."""
    return category_counts(votes, ["site_id", "VotePostId"], "VoteTypeId", PROFILE_VOTE_TYPES)


def selected_badges(badges: DataFrame, names: Sequence[str] = SELECTED_BADGES) -> DataFrame:
    """Badge rows whose name is exactly one of the counted badges, by default the six of the acceptance model."""
    return badges.where(F.col("Name").isin(list(names)))


def badge_counts(badges: DataFrame, spec: FeatureSpec = ACCEPTANCE) -> DataFrame:
    """Per user holding any counted badge, one count column per badge.

    The name filter runs before the shuffle, so only counted badges move.
    """
    return category_counts(
        selected_badges(badges, spec.badges),
        ["site_id", "BadgeUserId"],
        "Name",
        spec.badge_columns,
    )


def vote_type_distribution(votes: DataFrame) -> DataFrame:
    """Per site and vote type: vote lines and distinct voted posts."""
    return votes.groupBy("site_id", "VoteTypeId").agg(
        F.count(F.lit(1)).alias("votes"),
        F.countDistinct("VotePostId").alias("posts"),
    )

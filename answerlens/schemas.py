"""Declarative descriptions of the dump entities and of the feature table.

Every typed scan is driven by one ``EntitySpec``: which XML attributes it
reads, what column each becomes, its kind (32-bit integer, date, text) and
whether a row without it is rejected. Nothing else in a dump line is read, so
attributes outside the spec can never reject a row.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

INT = "int"
DATE = "date"
TEXT = "text"
WORDS = "words"  # decoded text reduced to its word count


@dataclass(frozen=True)
class Field:
    attribute: str
    column: str
    kind: str
    required: bool = False


@dataclass(frozen=True)
class EntitySpec:
    entity: str
    table: str
    fields: tuple[Field, ...]

    @property
    def parsed_fields(self) -> tuple[Field, ...]:
        """Fields whose text must parse (integers and dates): required ones
        first, then optional ones, each in listed order."""
        parsed = [f for f in self.fields if f.kind in (INT, DATE)]
        return tuple([f for f in parsed if f.required] + [f for f in parsed if not f.required])

    @property
    def required_fields(self) -> tuple[Field, ...]:
        return tuple(f for f in self.fields if f.required)

    @property
    def columns(self) -> list[str]:
        return [f.column for f in self.fields]

    def reading(self, *more: Field) -> EntitySpec:
        """The same entity with further attributes read."""
        return replace(self, fields=(*self.fields, *more))


# Row lines are indented by exactly two spaces; anything else is not a row.
ROW_PREFIX = "  <row "

POSTS = EntitySpec(
    "post",
    "post_rows",
    (
        Field("Id", "Id", INT, True),
        Field("PostTypeId", "PostTypeId", INT, True),
        Field("ParentId", "ParentId", INT),
        Field("AcceptedAnswerId", "AcceptedAnswerId", INT),
        Field("CreationDate", "CreationDate", DATE, True),
        Field("Score", "Score", INT, True),
        Field("ViewCount", "ViewCount", INT),
        Field("Body", "Body", TEXT),
        Field("OwnerUserId", "OwnerUserId", INT, True),
        Field("ClosedDate", "ClosedDate", DATE),
        Field("CommentCount", "CommentCount", INT),
        Field("FavoriteCount", "FavoriteCount", INT),
    ),
)

USERS = EntitySpec(
    "user",
    "user_rows",
    (
        Field("Id", "UserId", INT, True),
        Field("Reputation", "Reputation", INT, True),
        Field("CreationDate", "UserCreationDate", DATE, True),
        Field("Age", "Age", INT),
        Field("AboutMe", "AboutMeLength", WORDS),
        Field("Views", "Views", INT, True),
        Field("UpVotes", "UpVotes", INT, True),
        Field("DownVotes", "DownVotes", INT, True),
    ),
)

COMMENTS = EntitySpec(
    "comment",
    "comment_rows",
    (
        Field("PostId", "CommentPostId", INT, True),
        Field("UserId", "CommentUserId", INT, True),
        Field("Score", "Score", INT, True),
    ),
)

VOTES = EntitySpec(
    "vote",
    "vote_rows",
    (
        Field("PostId", "VotePostId", INT, True),
        Field("VoteTypeId", "VoteTypeId", INT, True),
    ),
)

BADGES = EntitySpec(
    "badge",
    "badge_rows",
    (
        Field("UserId", "BadgeUserId", INT, True),
        Field("Name", "Name", TEXT),
    ),
)

POST_LINKS = EntitySpec(
    "postlink",
    "postlink_rows",
    (Field("PostId", "LinkPostId", INT, True),),
)

ENTITIES: dict[str, EntitySpec] = {
    s.entity: s for s in (POSTS, USERS, COMMENTS, VOTES, BADGES, POST_LINKS)
}

# Dump file of each entity inside a site archive, in the order the extraction reads them.
DUMP_FILES: dict[str, str] = {
    "Posts.xml": "post",
    "Users.xml": "user",
    "Comments.xml": "comment",
    "Votes.xml": "vote",
    "Badges.xml": "badge",
    "PostLinks.xml": "postlink",
}

# The six badge names the model counts, in column order, and their column names.
SELECTED_BADGES: tuple[str, ...] = (
    "Suffrage",
    "Electorate",
    "Civic Duty",
    "Explainer",
    "Refiner",
    "Nice Question",
)


def badge_column(name: str) -> str:
    return name.replace(" ", "_")


BADGE_COLUMNS: tuple[str, ...] = tuple(badge_column(n) for n in SELECTED_BADGES)

# Vote types counted per post for the label and two side features:
# 1 = accepted by originator, 4 = offensive, 5 = favourite.
FEATURE_VOTE_TYPES: tuple[tuple[int, str], ...] = (
    (1, "AcceptedByOriginator"),
    (4, "Offensive"),
    (5, "Favorite"),
)

# Vote profile of a post: 2 up, 3 down, 1 accept, 5 favourite, 10 deletion.
PROFILE_VOTE_TYPES: tuple[tuple[int, str], ...] = (
    (2, "up_votes"),
    (3, "down_votes"),
    (1, "accept_votes"),
    (5, "favorite_votes"),
    (10, "deletion_votes"),
)

# Columns of the per-answer feature table, in order, with their Spark SQL types.
FEATURE_COLUMNS: tuple[tuple[str, str], ...] = (
    ("site_id", "string"),
    ("AnswerId", "int"),
    ("Score", "int"),
    ("ViewCount", "int"),
    ("BodyLength", "int"),
    ("CommentCount", "int"),
    ("FavoriteCount", "int"),
    ("TimeSinceCreation", "bigint"),
    ("SumCommentScore", "bigint"),
    ("LinksCount", "int"),
    ("AcceptedByOriginator", "int"),
    ("Offensive", "int"),
    ("Favorite", "int"),
    ("UserId", "int"),
    ("Reputation", "int"),
    ("UserCreationDate", "bigint"),
    ("Age", "int"),
    ("AboutMeLength", "int"),
    ("Views", "int"),
    ("UpVotes", "int"),
    ("DownVotes", "int"),
    ("Suffrage", "int"),
    ("Electorate", "int"),
    ("Civic_Duty", "int"),
    ("Explainer", "int"),
    ("Refiner", "int"),
    ("Nice_Question", "int"),
)

# The ten model inputs, in vector order.
MODEL_FEATURES: tuple[str, ...] = (
    "Score",
    "BodyLength",
    "CommentCount",
    "TimeSinceCreation",
    "SumCommentScore",
    "UserCreationDate",
    "Age",
    "AboutMeLength",
    "Explainer",
    "Nice_Question",
)

LABEL_SOURCE = "AcceptedByOriginator"
SPLIT_SEED = 42
TRAIN_FRACTION = 0.8

# Feature columns that are there whatever votes and badges are counted.
_COUNTED = {name for _, name in FEATURE_VOTE_TYPES} | set(BADGE_COLUMNS)
_FIXED_COLUMNS = tuple((c, kind) for c, kind in FEATURE_COLUMNS if c not in _COUNTED)


@dataclass(frozen=True)
class FeatureSpec:
    """What the feature table counts and what the model makes of it.

    ``vote_types`` are ``(type, name)`` pairs, ``badges`` exact badge names;
    ``inputs`` and ``label`` name counted votes, badges or other feature
    columns, matched in their exact case. The label is whether its column is
    above 0. ``carried`` answer columns travel along at the end of the table.
    """

    vote_types: tuple[tuple[int, str], ...] = FEATURE_VOTE_TYPES
    badges: tuple[str, ...] = SELECTED_BADGES
    inputs: tuple[str, ...] = MODEL_FEATURES
    label: str = LABEL_SOURCE
    carried: tuple[str, ...] = ()

    @cached_property
    def _columns(self) -> dict[str, str]:
        """Column of each counted vote and badge; one that differs from another column in case only gets a mark."""
        taken = {c.lower() for c, _ in _FIXED_COLUMNS} | {c.lower() for c in self.carried}
        found = {}
        for name in (*(name for _, name in self.vote_types), *self.badges):
            column = badge_column(name)
            while column.lower() in taken:
                column += "_count"
            taken.add(column.lower())
            if name in found or name in dict(_FIXED_COLUMNS):
                raise ValueError(f"Two feature columns are named {name}")
            found[name] = column
        return found

    @property
    def vote_columns(self) -> tuple[tuple[int, str], ...]:
        return tuple((t, self._columns[name]) for t, name in self.vote_types)

    @property
    def badge_columns(self) -> tuple[tuple[str, str], ...]:
        return tuple((name, self._columns[name]) for name in self.badges)

    @property
    def columns(self) -> tuple[str, ...]:
        """The feature table's columns in order."""
        fixed = [c for c, _ in _FIXED_COLUMNS]
        side = fixed.index("UserId")
        votes, badges = ([c for _, c in pairs] for pairs in (self.vote_columns, self.badge_columns))
        return (*fixed[:side], *votes, *fixed[side:], *badges, *self.carried)

    def column(self, name: str) -> str:
        """The table's column for an input or label given by ``name``."""
        column = self._columns.get(name, name)
        if column not in self.columns:
            raise ValueError(f"No feature column is named {name}")
        return column

    @property
    def input_columns(self) -> tuple[str, ...]:
        return tuple(self.column(name) for name in self.inputs)


ACCEPTANCE = FeatureSpec()

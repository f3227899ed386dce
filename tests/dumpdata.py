"""Builds small dump line tables for tests. All lines are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from answerlens.schemas import ENTITIES

CURRENT = dt.datetime(2026, 9, 1)
OLDER = dt.datetime(2026, 6, 1)

ROOT_TAGS = {
    "post": "posts",
    "user": "users",
    "comment": "comments",
    "vote": "votes",
    "badge": "badges",
    "postlink": "postlinks",
}


def dump_file(entity: str, rows: list[str]) -> list[str]:
    """A whole dump file: declaration, root tag, the given lines, closing tag."""
    tag = ROOT_TAGS[entity]
    return ['<?xml version="1.0" encoding="utf-8"?>', f"<{tag}>", *rows, f"</{tag}>"]


def write_tables(spark, path: str, files: dict[str, list[tuple[str, dt.datetime, list[str]]]]) -> str:
    """Writes one Parquet table per entity; ``files[entity]`` lists (site_id, dump_at, row lines)."""
    os.makedirs(path, exist_ok=True)
    for entity, spec in ENTITIES.items():
        rows = []
        for site_id, dump_at, lines in files.get(entity, []):
            for i, line in enumerate(dump_file(entity, lines), start=1):
                rows.append((site_id, dump_at, i, line))
        df = spark.createDataFrame(rows, "site_id string, dump_at timestamp, line_no bigint, line string")
        df.coalesce(1).write.mode("errorifexists").parquet(os.path.join(path, f"{spec.table}.parquet"))
    return path


# A small invented site: five feature rows with known values.
GOLDEN_POSTS = [
    '  <row Id="1" PostTypeId="1" AcceptedAnswerId="11" CreationDate="2018-01-01T00:00:00.000" Score="3" OwnerUserId="101" />',
    '  <row Id="2" PostTypeId="1" AcceptedAnswerId="13" CreationDate="2018-01-02T00:00:00.000" Score="0" OwnerUserId="101" ClosedDate="2018-01-05T00:00:00.000" />',
    '  <row Id="3" PostTypeId="1" CreationDate="2018-01-03T00:00:00.000" Score="0" />',
    '  <row Id="10" PostTypeId="2" ParentId="1" CreationDate="2018-01-01T00:30:00.000" Score="0" Body="bare & ampersand" OwnerUserId="100" />',
    '  <row Id="11" PostTypeId="2" ParentId="1" CreationDate="2018-01-01T01:00:00.000" Score="5" Body="&lt;p&gt;use a join&lt;/p&gt;&#xA;" OwnerUserId="100" CommentCount="3" />',
    '  <row Id="12" PostTypeId="2" ParentId="1" CreationDate="2018-01-01T00:00:01.500" Score="-1" ViewCount="7" Body=" a  b " OwnerUserId="101" FavoriteCount="2" />',
    '  <row Id="13" PostTypeId="2" ParentId="2" CreationDate="2018-01-02T02:00:00.000" Score="2" ViewCount="" Body="" OwnerUserId="100" />',
    '  <row Id="14" PostTypeId="2" ParentId="3" CreationDate="2018-01-03T02:00:00.000" Score="0" Body="  " OwnerUserId="999" />',
    '  <row Id="15" PostTypeId="2" ParentId="1" CreationDate="2018-01-01T03:00:00.000" Score="9" Body="no owner" />',
    '  <row Id="16" PostTypeId="2" ParentId="1" CreationDate="2017-12-31T23:59:00.000" Score="1" OwnerUserId="102" />',
    '  <row Id="17" PostTypeId="2" ParentId="1" CreationDate="2018-01-01T04:00:00.000" Score="0" ViewCount="x" OwnerUserId="100" />',
    '  <row Id="18" PostTypeId="5" CreationDate="2018-01-01T05:00:00.000" Score="0" OwnerUserId="100" />',
    '<row Id="19" PostTypeId="2" ParentId="1" CreationDate="2018-01-01T06:00:00.000" Score="0" OwnerUserId="100" />',
]
GOLDEN_USERS = [
    '  <row Id="100" Reputation="500" CreationDate="2017-01-01T00:00:00.000" Age="30" AboutMe="I like data" Views="10" UpVotes="20" DownVotes="1" />',
    '  <row Id="101" Reputation="1" CreationDate="2017-06-01T00:00:00.000" Views="0" UpVotes="0" DownVotes="0" />',
    '  <row Id="102" Reputation="7" CreationDate="2017-07-01T00:00:00.000" Age="n/a" Views="0" UpVotes="0" DownVotes="0" />',
]
GOLDEN_COMMENTS = [
    '  <row PostId="11" UserId="101" Score="2" />',
    '  <row PostId="11" UserId="100" Score="3" />',
    '  <row PostId="11" Score="9" />',
    '  <row PostId="12" UserId="100" Score="0" />',
    '  <row PostId="1" UserId="100" Score="4" />',
]
GOLDEN_VOTES = [
    '  <row PostId="11" VoteTypeId="1" />',
    '  <row PostId="11" VoteTypeId="2" />',
    '  <row PostId="11" VoteTypeId="5" />',
    '  <row PostId="11" VoteTypeId="5" />',
    '  <row PostId="12" VoteTypeId="4" />',
    '  <row PostId="13" VoteTypeId="2" />',
    '  <row PostId="1" VoteTypeId="5" />',
]
GOLDEN_BADGES = [
    '  <row UserId="100" Name="Nice Question" />',
    '  <row UserId="100" Name="Nice Question" />',
    '  <row UserId="100" Name="Explainer" />',
    '  <row UserId="100" Name="Civic Duty" />',
    '  <row UserId="101" Name="Teacher" />',
    '  <row UserId="101" Name="explainer" />',
    '  <row UserId="102" Name="Refiner" />',
]
GOLDEN_LINKS = [
    '  <row PostId="11" RelatedPostId="1" />',
    '  <row PostId="11" RelatedPostId="2" />',
    '  <row PostId="1" RelatedPostId="12" />',
]

# Expected feature rows of the golden site, without site_id; None is NULL.
GOLDEN_FEATURES = [
    (11, 5, 0, 3, 3, 0, 3600000, 5, 2, 1, 0, 2, 100, 500, 1483228800000, 30, 3, 10, 20, 1, 0, 0, 1, 1, 0, 2),
    (12, -1, 7, 4, 0, 2, 1500, 0, 0, 0, 1, 0, 101, 1, 1496275200000, 0, 1, 0, 0, 0, 0, 0, 0, 0, 0, 0),
    (13, 2, 0, 1, 0, 0, 0, 0, 0, 0, 0, 0, 100, 500, 1483228800000, 30, 3, 10, 20, 1, 0, 0, 1, 1, 0, 2),
    (14, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0) + (None,) * 14,
    (16, 1, 0, 1, 0, 0, -60000, 0, 0, 0, 0, 0) + (None,) * 14,
]


def golden_files(site_id: str = "tea.example.com", dump_at: dt.datetime = CURRENT):
    return {
        "post": [(site_id, dump_at, GOLDEN_POSTS)],
        "user": [(site_id, dump_at, GOLDEN_USERS)],
        "comment": [(site_id, dump_at, GOLDEN_COMMENTS)],
        "vote": [(site_id, dump_at, GOLDEN_VOTES)],
        "badge": [(site_id, dump_at, GOLDEN_BADGES)],
        "postlink": [(site_id, dump_at, GOLDEN_LINKS)],
    }


def merge(*file_sets):
    out: dict[str, list] = {}
    for files in file_sets:
        for entity, items in files.items():
            out.setdefault(entity, []).extend(items)
    return out

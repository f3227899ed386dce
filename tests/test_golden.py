"""The feature table of a small invented site, value by value."""

import os

from dumpdata import CURRENT, GOLDEN_FEATURES, OLDER, GOLDEN_VOTES, golden_files, merge, write_tables
from pyspark.sql import functions as F

from answerlens import queries as q
from answerlens.operators import features as feat
from answerlens.tables import DumpTables


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_golden_feature_rows(spark, scratch_dir):
    tables = write_tables(spark, os.path.join(scratch_dir, "t"), golden_files())
    got = _rows(q.answer_features(spark, tables).drop("site_id"))
    assert got == sorted(GOLDEN_FEATURES)


def test_valid_row_counts(spark, scratch_dir):
    tables = write_tables(spark, os.path.join(scratch_dir, "t"), golden_files())
    counts = {
        "post": q.scan_posts(spark, tables).count(),
        "user": q.scan_users(spark, tables).count(),
        "comment": q.scan_comments(spark, tables).count(),
        "vote": q.scan_votes(spark, tables).count(),
        "badge": q.scan_badges(spark, tables).count(),
        "postlink": q.scan_post_links(spark, tables).count(),
    }
    assert counts == {"post": 8, "user": 2, "comment": 4, "vote": 7, "badge": 7, "postlink": 3}


def test_quarantine_reasons(spark, scratch_dir):
    tables = write_tables(spark, os.path.join(scratch_dir, "t"), golden_files())
    rejected = {
        (r["entity"], r["line_no"]): (r["reason"], r["field"]) for r in q.rejected_dump_rows(spark, tables).collect()
    }
    # line numbers count the declaration and root tag lines of the file
    assert rejected[("post", 6)] == ("malformed", None)
    assert rejected[("post", 11)] == ("missing", "OwnerUserId")
    assert rejected[("post", 13)] == ("unparsable", "ViewCount")
    assert rejected[("user", 5)] == ("unparsable", "Age")
    assert rejected[("comment", 5)] == ("missing", "UserId")
    assert len(rejected) == 6  # the unindented post line is not a row at all


def test_two_sites_never_mix(spark, scratch_dir):
    files = merge(golden_files("a.example.com"), golden_files("b.example.net"))
    tables = write_tables(spark, os.path.join(scratch_dir, "t"), files)
    features = q.answer_features(spark, tables)
    for site in ("a.example.com", "b.example.net"):
        assert _rows(features.where(f"site_id = '{site}'").drop("site_id")) == sorted(GOLDEN_FEATURES)


def test_older_dump_is_ignored(spark, scratch_dir):
    # The older dump of the same site votes differently; only the current dump counts.
    old = golden_files(dump_at=OLDER)
    old["vote"] = [("tea.example.com", OLDER, GOLDEN_VOTES + ['  <row PostId="12" VoteTypeId="1" />'] * 3)]
    tables = write_tables(spark, os.path.join(scratch_dir, "t"), merge(golden_files(), old))
    assert _rows(q.answer_features(spark, tables).drop("site_id")) == sorted(GOLDEN_FEATURES)


def test_answer_without_parent_and_junk_after_row(spark, scratch_dir):
    files = golden_files()
    posts = list(files["post"][0][2])
    posts.append('  <row Id="20" PostTypeId="2" CreationDate="2018-01-01T00:00:00.000" Score="0" OwnerUserId="100" />')
    posts.append(
        '  <row Id="21" PostTypeId="2" ParentId="1" CreationDate="2018-01-01T02:00:00.000" Score="0" OwnerUserId="100" /> trailing'
    )
    files["post"] = [("tea.example.com", CURRENT, posts)]
    tables = write_tables(spark, os.path.join(scratch_dir, "t"), files)
    got = q.answer_features(spark, tables)
    ids = sorted(r["AnswerId"] for r in got.collect())
    assert ids == [11, 12, 13, 14, 16, 21]
    assert got.where("AnswerId = 21").first()["TimeSinceCreation"] == 7_200_000


def test_repeated_accepting_vote_counts_twice(spark, scratch_dir):
    files = golden_files()
    files["vote"] = [("tea.example.com", CURRENT, GOLDEN_VOTES + ['  <row PostId="11" VoteTypeId="1" />'])]
    tables = write_tables(spark, os.path.join(scratch_dir, "t"), files)
    row = q.answer_features(spark, tables).where("AnswerId = 11").first()
    assert row["AcceptedByOriginator"] == 2


def test_step_by_step_joins_equal_fused_plan(spark, sf0001):
    t = DumpTables(spark, sf0001)
    stepwise = feat.answers_with_votes(
        feat.answers_with_links(feat.answers_with_comments(t.answers_with_question(), t.comments), t.links), t.votes
    )
    assert _rows(stepwise) == _rows(t.answer_side())


def test_attribute_names_match_in_their_exact_case(spark, scratch_dir):
    rest = 'PostTypeId="1" CreationDate="2018-01-01T00:00:00.000" Score="3" OwnerUserId="2"'
    lines = [
        f'  <row id="3" {rest} />',
        f"  <row Id=\"4\" id=\"9\" {rest} viewcount=\"77\" Body='says \" id=' />",
        f'  <row Id="5" {rest} Body="a viewcount= b" ViewCount="6" />',
    ]
    tables = write_tables(spark, os.path.join(scratch_dir, "t"), {"post": [("s.com", CURRENT, lines)]})
    assert _rows(q.scan_posts(spark, tables).select("Id", F.coalesce("ViewCount", F.lit(0)))) == [(4, 0), (5, 6)]
    assert [(r["reason"], r["field"]) for r in q.rejected_dump_rows(spark, tables).collect()] == [("missing", "Id")]

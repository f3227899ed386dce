"""Reference SQL for the typed scans, written for DuckDB over the raw dump tables.

These statements restate the scan rules without an XML parser: a row line is
well formed when it matches a strict pattern of double-quoted attributes
whose text uses only the predefined and numeric entity references;
attributes are then read by name. They serve as an independent check of the
Spark scans, which parse with ``from_xml``. Each ``*_CTE`` fragment defines
one valid-row relation and is shared by the downstream statements.
"""

from __future__ import annotations

# A well-formed, self-closing row element followed by anything.
WELL_FORMED_ROW = (
    r"""(?s)  <row(\s+[A-Za-z_][A-Za-z0-9_.-]*\s*=\s*"([^"<&]|&(lt|gt|amp|quot|apos|#x[0-9A-Fa-f]+|#[0-9]+);)*")*\s*/>.*"""
)


def _current(table: str, alias: str) -> str:
    return f"""{alias}_lines AS (
  SELECT r.site_id, r.line_no, r.line
  FROM {table} r
  JOIN (SELECT site_id, max(dump_at) AS latest FROM {table} GROUP BY site_id) l
    ON r.site_id = l.site_id AND r.dump_at = l.latest
  WHERE starts_with(r.line, '  <row ')
)"""


def _attr(name: str) -> str:
    return (
        f"""CASE WHEN regexp_matches(line, ' {name}="') """
        f"""THEN regexp_extract(line, ' {name}="([^"]*)"', 1) END AS a_{name}"""
    )


def _int_ok(v: str) -> str:
    return (
        f"(regexp_full_match({v}, '[+-]?[0-9]+') AND "
        f"TRY_CAST({v} AS HUGEINT) BETWEEN -2147483648 AND 2147483647)"
    )


def _int(v: str) -> str:
    return f"CASE WHEN {_int_ok(v)} THEN CAST({v} AS INTEGER) END"


def _date_ms(v: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\\.[0-9]{{1,3}}') "
        f"THEN epoch_ms(try_strptime(substr({v}, 1, 19), '%Y-%m-%dT%H:%M:%S')) "
        f"+ CAST(rpad(split_part({v}, '.', 2), 3, '0') AS BIGINT) END"
    )


def _decode(v: str) -> str:
    return (
        f"replace(replace(replace(replace(replace(replace(replace(replace(coalesce({v}, ''), "
        "'&lt;', '<'), '&gt;', '>'), '&quot;', '\"'), '&apos;', ''''), "
        "'&#xA;', chr(10)), '&#x9;', chr(9)), '&#xD;', chr(13)), '&amp;', '&')"
    )


def _words(v: str) -> str:
    return (
        f"CASE WHEN {v} = '' THEN 1 WHEN rtrim({v}, ' ') = '' THEN 0 "
        f"ELSE len(string_split(rtrim({v}, ' '), ' ')) END"
    )


def _present(v: str) -> str:
    return f"({v} IS NOT NULL AND {v} <> '')"


def _scan(alias, table, required, optional, columns, text_cols=()):
    """Valid rows of one entity (``alias``) and every row with its rejection
    reason (``alias``_all) for the quarantine check.

    ``required`` and ``optional``: (attribute, kind) pairs in listed order,
    kind 'int' or 'date'. ``columns``: output expressions over a_* attributes.
    """
    kinds = dict(required + optional)
    attrs = [a for a, _ in required] + [a for a, _ in optional] + list(text_cols)
    missing_cases = " ".join(f"WHEN NOT {_present('a_' + a)} THEN '{a}'" for a, _ in required)
    bad = []
    for a, _ in required + optional:
        val = _int(f"a_{a}") if kinds[a] == "int" else _date_ms(f"a_{a}")
        bad.append(f"WHEN {_present('a_' + a)} AND ({val}) IS NULL THEN '{a}'")
    unparsable_cases = " ".join(bad)
    return f"""{_current(table, alias)},
{alias}_raw AS (
  SELECT site_id, line_no, line,
    regexp_full_match(line, '{WELL_FORMED_ROW}') AS wf,
    {", ".join(_attr(a) for a in attrs)}
  FROM {alias}_lines
),
{alias}_checked AS (
  SELECT *,
    CASE WHEN NOT wf THEN NULL ELSE CASE {missing_cases} END END AS missing_field,
    CASE WHEN NOT wf THEN NULL ELSE CASE {unparsable_cases} ELSE NULL END END AS bad_field
  FROM {alias}_raw
),
{alias}_all AS (
  SELECT site_id, line_no, line,
    CASE WHEN NOT wf THEN 'malformed' WHEN missing_field IS NOT NULL THEN 'missing'
         WHEN bad_field IS NOT NULL THEN 'unparsable' END AS reason,
    CASE WHEN wf THEN coalesce(missing_field, bad_field) END AS field,
    {", ".join(columns)}
  FROM {alias}_checked
),
{alias} AS (SELECT * EXCLUDE (reason, field, line) FROM {alias}_all WHERE reason IS NULL)"""


POSTS_CTE = _scan(
    "posts",
    "post_rows",
    [("Id", "int"), ("PostTypeId", "int"), ("CreationDate", "date"), ("Score", "int"), ("OwnerUserId", "int")],
    [
        ("ParentId", "int"),
        ("AcceptedAnswerId", "int"),
        ("ViewCount", "int"),
        ("ClosedDate", "date"),
        ("CommentCount", "int"),
        ("FavoriteCount", "int"),
    ],
    [
        f"{_int('a_Id')} AS Id",
        f"{_int('a_PostTypeId')} AS PostTypeId",
        f"{_int('a_ParentId')} AS ParentId",
        f"{_int('a_AcceptedAnswerId')} AS AcceptedAnswerId",
        f"{_date_ms('a_CreationDate')} AS CreationDate",
        f"{_int('a_Score')} AS Score",
        f"{_int('a_ViewCount')} AS ViewCount",
        f"{_decode('a_Body')} AS Body",
        f"{_int('a_OwnerUserId')} AS OwnerUserId",
        f"{_date_ms('a_ClosedDate')} AS ClosedDate",
        f"{_int('a_CommentCount')} AS CommentCount",
        f"{_int('a_FavoriteCount')} AS FavoriteCount",
    ],
    text_cols=("Body",),
)

USERS_CTE = _scan(
    "users",
    "user_rows",
    [("Id", "int"), ("Reputation", "int"), ("CreationDate", "date"), ("Views", "int"), ("UpVotes", "int"), ("DownVotes", "int")],
    [("Age", "int")],
    [
        f"{_int('a_Id')} AS UserId",
        f"{_int('a_Reputation')} AS Reputation",
        f"{_date_ms('a_CreationDate')} AS UserCreationDate",
        f"{_int('a_Age')} AS Age",
        f"{_words(_decode('a_AboutMe'))} AS AboutMeLength",
        f"{_int('a_Views')} AS Views",
        f"{_int('a_UpVotes')} AS UpVotes",
        f"{_int('a_DownVotes')} AS DownVotes",
    ],
    text_cols=("AboutMe",),
)

COMMENTS_CTE = _scan(
    "comments",
    "comment_rows",
    [("PostId", "int"), ("UserId", "int"), ("Score", "int")],
    [],
    [f"{_int('a_PostId')} AS CommentPostId", f"{_int('a_UserId')} AS CommentUserId", f"{_int('a_Score')} AS Score"],
)

VOTES_CTE = _scan(
    "votes",
    "vote_rows",
    [("PostId", "int"), ("VoteTypeId", "int")],
    [],
    [f"{_int('a_PostId')} AS VotePostId", f"{_int('a_VoteTypeId')} AS VoteTypeId"],
)

BADGES_CTE = _scan(
    "badges",
    "badge_rows",
    [("UserId", "int")],
    [],
    [f"{_int('a_UserId')} AS BadgeUserId", f"{_decode('a_Name')} AS Name"],
    text_cols=("Name",),
)

LINKS_CTE = _scan(
    "links",
    "postlink_rows",
    [("PostId", "int")],
    [],
    [f"{_int('a_PostId')} AS LinkPostId"],
)

SCAN_POSTS_SQL = f"WITH {POSTS_CTE} SELECT * FROM posts"
SCAN_USERS_SQL = f"WITH {USERS_CTE} SELECT * FROM users"
SCAN_COMMENTS_SQL = f"WITH {COMMENTS_CTE} SELECT * FROM comments"
SCAN_VOTES_SQL = f"WITH {VOTES_CTE} SELECT * FROM votes"
SCAN_BADGES_SQL = f"WITH {BADGES_CTE} SELECT * FROM badges"
SCAN_POST_LINKS_SQL = f"WITH {LINKS_CTE} SELECT * FROM links"

REJECTED_DUMP_ROWS_SQL = f"""WITH {POSTS_CTE}, {USERS_CTE}, {COMMENTS_CTE}, {VOTES_CTE}, {BADGES_CTE}, {LINKS_CTE}
SELECT site_id, 'post' AS entity, line_no, reason, field, line FROM posts_all WHERE reason IS NOT NULL
UNION ALL SELECT site_id, 'user', line_no, reason, field, line FROM users_all WHERE reason IS NOT NULL
UNION ALL SELECT site_id, 'comment', line_no, reason, field, line FROM comments_all WHERE reason IS NOT NULL
UNION ALL SELECT site_id, 'vote', line_no, reason, field, line FROM votes_all WHERE reason IS NOT NULL
UNION ALL SELECT site_id, 'badge', line_no, reason, field, line FROM badges_all WHERE reason IS NOT NULL
UNION ALL SELECT site_id, 'postlink', line_no, reason, field, line FROM links_all WHERE reason IS NOT NULL"""

SCAN_DUMP_ROWS_SQL = f"""WITH {_current('post_rows', 'p')}, {_current('user_rows', 'u')}, {_current('comment_rows', 'c')},
{_current('vote_rows', 'v')}, {_current('badge_rows', 'b')}, {_current('postlink_rows', 'l')}
SELECT site_id, 'post' AS entity, line_no, line FROM p_lines
UNION ALL SELECT site_id, 'user', line_no, line FROM u_lines
UNION ALL SELECT site_id, 'comment', line_no, line FROM c_lines
UNION ALL SELECT site_id, 'vote', line_no, line FROM v_lines
UNION ALL SELECT site_id, 'badge', line_no, line FROM b_lines
UNION ALL SELECT site_id, 'postlink', line_no, line FROM l_lines"""

LATEST_DUMPS_SQL = """WITH d AS (
  SELECT site_id, 'post' AS entity, dump_at, count(*) AS lines FROM post_rows GROUP BY ALL
  UNION ALL SELECT site_id, 'user', dump_at, count(*) FROM user_rows GROUP BY ALL
  UNION ALL SELECT site_id, 'comment', dump_at, count(*) FROM comment_rows GROUP BY ALL
  UNION ALL SELECT site_id, 'vote', dump_at, count(*) FROM vote_rows GROUP BY ALL
  UNION ALL SELECT site_id, 'badge', dump_at, count(*) FROM badge_rows GROUP BY ALL
  UNION ALL SELECT site_id, 'postlink', dump_at, count(*) FROM postlink_rows GROUP BY ALL
)
SELECT site_id, entity, dump_at, CAST(lines AS BIGINT) AS lines,
  lead(dump_at) OVER w IS NULL AS is_current, lead(dump_at) OVER w AS newer_dump_at
FROM d WINDOW w AS (PARTITION BY site_id, entity ORDER BY dump_at)"""

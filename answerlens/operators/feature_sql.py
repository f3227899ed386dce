"""Reference SQL for the per-post tables, the feature table and the reports.

Written for DuckDB over the raw dump tables, on top of the scan fragments of
``answerlens.sources.dump_sql``. Each statement restates one query's result
in plain joins and aggregates, as an independent check of the Spark plans.
"""

from __future__ import annotations

from answerlens.schemas import MODEL_FEATURES
from answerlens.sources.dump_sql import BADGES_CTE, COMMENTS_CTE, LINKS_CTE, POSTS_CTE, USERS_CTE, VOTES_CTE

ALL_SCANS = f"{POSTS_CTE}, {USERS_CTE}, {COMMENTS_CTE}, {VOTES_CTE}, {BADGES_CTE}, {LINKS_CTE}"

_WORDS = (
    "CASE WHEN Body = '' THEN 1 WHEN rtrim(Body, ' ') = '' THEN 0 "
    "ELSE len(string_split(rtrim(Body, ' '), ' ')) END"
)

POST_TABLES = f"""
answers AS (
  SELECT site_id, line_no, Id AS AnswerId, ParentId, CreationDate AS AnswerCreationDate, Score,
    coalesce(ViewCount, 0) AS ViewCount, {_WORDS} AS BodyLength, OwnerUserId,
    coalesce(CommentCount, 0) AS CommentCount, coalesce(FavoriteCount, 0) AS FavoriteCount
  FROM posts WHERE PostTypeId = 2 AND ParentId IS NOT NULL
),
open_questions AS (
  SELECT site_id, line_no, Id AS QuestionId, CreationDate AS QuestionCreationDate
  FROM posts WHERE PostTypeId = 1 AND ClosedDate IS NULL
),
awq AS (
  SELECT a.site_id, a.AnswerId, a.Score, a.ViewCount, a.BodyLength, a.OwnerUserId, a.CommentCount,
    a.FavoriteCount, a.AnswerCreationDate - q.QuestionCreationDate AS TimeSinceCreation
  FROM answers a LEFT JOIN open_questions q ON a.site_id = q.site_id AND a.ParentId = q.QuestionId
),
comment_scores AS (
  SELECT site_id, CommentPostId AS CommentScorePostId, CAST(sum(Score) AS BIGINT) AS SumCommentScore
  FROM comments GROUP BY ALL
),
link_counts AS (
  SELECT site_id, LinkPostId, CAST(count(*) AS INTEGER) AS LinksCount FROM links GROUP BY ALL
),
vote_counts AS (
  SELECT site_id, VotePostId,
    CAST(count(*) FILTER (WHERE VoteTypeId = 1) AS INTEGER) AS AcceptedByOriginator,
    CAST(count(*) FILTER (WHERE VoteTypeId = 4) AS INTEGER) AS Offensive,
    CAST(count(*) FILTER (WHERE VoteTypeId = 5) AS INTEGER) AS Favorite
  FROM votes GROUP BY ALL
),
selected_badges AS (
  SELECT * FROM badges
  WHERE Name IN ('Suffrage', 'Electorate', 'Civic Duty', 'Explainer', 'Refiner', 'Nice Question')
),
badge_counts AS (
  SELECT site_id, BadgeUserId,
    CAST(count(*) FILTER (WHERE Name = 'Suffrage') AS INTEGER) AS Suffrage,
    CAST(count(*) FILTER (WHERE Name = 'Electorate') AS INTEGER) AS Electorate,
    CAST(count(*) FILTER (WHERE Name = 'Civic Duty') AS INTEGER) AS Civic_Duty,
    CAST(count(*) FILTER (WHERE Name = 'Explainer') AS INTEGER) AS Explainer,
    CAST(count(*) FILTER (WHERE Name = 'Refiner') AS INTEGER) AS Refiner,
    CAST(count(*) FILTER (WHERE Name = 'Nice Question') AS INTEGER) AS Nice_Question
  FROM selected_badges GROUP BY ALL
),
user_profiles AS (
  SELECT u.site_id, u.UserId, u.Reputation, u.UserCreationDate, coalesce(u.Age, 0) AS Age, u.AboutMeLength,
    u.Views, u.UpVotes, u.DownVotes,
    coalesce(b.Suffrage, 0) AS Suffrage, coalesce(b.Electorate, 0) AS Electorate,
    coalesce(b.Civic_Duty, 0) AS Civic_Duty, coalesce(b.Explainer, 0) AS Explainer,
    coalesce(b.Refiner, 0) AS Refiner, coalesce(b.Nice_Question, 0) AS Nice_Question
  FROM users u LEFT JOIN badge_counts b ON u.site_id = b.site_id AND u.UserId = b.BadgeUserId
),
awc AS (
  SELECT a.*, c.SumCommentScore FROM awq a
  LEFT JOIN comment_scores c ON a.site_id = c.site_id AND a.AnswerId = c.CommentScorePostId
),
awl AS (
  SELECT a.*, l.LinksCount FROM awc a
  LEFT JOIN link_counts l ON a.site_id = l.site_id AND a.AnswerId = l.LinkPostId
),
awv AS (
  SELECT a.site_id, a.AnswerId, a.Score, a.ViewCount, a.BodyLength, a.OwnerUserId, a.CommentCount, a.FavoriteCount,
    coalesce(a.TimeSinceCreation, 0) AS TimeSinceCreation, coalesce(a.SumCommentScore, 0) AS SumCommentScore,
    coalesce(a.LinksCount, 0) AS LinksCount, coalesce(v.AcceptedByOriginator, 0) AS AcceptedByOriginator,
    coalesce(v.Offensive, 0) AS Offensive, coalesce(v.Favorite, 0) AS Favorite
  FROM awl a LEFT JOIN vote_counts v ON a.site_id = v.site_id AND a.AnswerId = v.VotePostId
),
answer_features AS (
  SELECT a.site_id, a.AnswerId, a.Score, a.ViewCount, a.BodyLength, a.CommentCount, a.FavoriteCount,
    a.TimeSinceCreation, a.SumCommentScore, a.LinksCount, a.AcceptedByOriginator, a.Offensive, a.Favorite,
    p.UserId, p.Reputation, p.UserCreationDate, p.Age, p.AboutMeLength, p.Views, p.UpVotes, p.DownVotes,
    p.Suffrage, p.Electorate, p.Civic_Duty, p.Explainer, p.Refiner, p.Nice_Question
  FROM awv a LEFT JOIN user_profiles p ON a.site_id = p.site_id AND a.OwnerUserId = p.UserId
),
accepted AS (
  SELECT DISTINCT site_id, VotePostId AS AnswerId FROM votes WHERE VoteTypeId = 1
)"""

_WITH = f"WITH {ALL_SCANS}, {POST_TABLES}"

ANSWERS_SQL = f"{_WITH} SELECT * FROM answers"
OPEN_QUESTIONS_SQL = f"{_WITH} SELECT * FROM open_questions"
ANSWERS_WITH_QUESTION_SQL = f"{_WITH} SELECT * FROM awq"
COMMENT_SCORES_SQL = f"{_WITH} SELECT * FROM comment_scores"
LINK_COUNTS_SQL = f"{_WITH} SELECT * FROM link_counts"
VOTE_COUNTS_SQL = f"{_WITH} SELECT * FROM vote_counts"
SELECTED_BADGES_SQL = f"{_WITH} SELECT * FROM selected_badges"
BADGE_COUNTS_SQL = f"{_WITH} SELECT * FROM badge_counts"
USER_PROFILES_SQL = f"{_WITH} SELECT * FROM user_profiles"
ANSWERS_WITH_COMMENTS_SQL = f"{_WITH} SELECT * FROM awc"
ANSWERS_WITH_LINKS_SQL = f"{_WITH} SELECT * FROM awl"
ANSWERS_WITH_VOTES_SQL = f"{_WITH} SELECT * FROM awv"
ANSWER_FEATURES_SQL = f"{_WITH} SELECT * FROM answer_features"

POST_VOTE_PROFILE_SQL = f"""{_WITH}
SELECT site_id, VotePostId,
  CAST(count(*) FILTER (WHERE VoteTypeId = 2) AS INTEGER) AS up_votes,
  CAST(count(*) FILTER (WHERE VoteTypeId = 3) AS INTEGER) AS down_votes,
  CAST(count(*) FILTER (WHERE VoteTypeId = 1) AS INTEGER) AS accept_votes,
  CAST(count(*) FILTER (WHERE VoteTypeId = 5) AS INTEGER) AS favorite_votes,
  CAST(count(*) FILTER (WHERE VoteTypeId = 10) AS INTEGER) AS deletion_votes
FROM votes GROUP BY ALL"""

MODEL_INPUT_SQL = f"""{_WITH}
SELECT site_id, AnswerId, Score, ViewCount, BodyLength, CommentCount, FavoriteCount, TimeSinceCreation,
  SumCommentScore, LinksCount, AcceptedByOriginator, Offensive, Favorite, coalesce(UserId, 0) AS UserId,
  coalesce(Reputation, 0) AS Reputation, coalesce(UserCreationDate, 0) AS UserCreationDate,
  coalesce(Age, 0) AS Age, coalesce(AboutMeLength, 0) AS AboutMeLength, coalesce(Views, 0) AS Views,
  coalesce(UpVotes, 0) AS UpVotes, coalesce(DownVotes, 0) AS DownVotes, coalesce(Suffrage, 0) AS Suffrage,
  coalesce(Electorate, 0) AS Electorate, coalesce(Civic_Duty, 0) AS Civic_Duty,
  coalesce(Explainer, 0) AS Explainer, coalesce(Refiner, 0) AS Refiner, coalesce(Nice_Question, 0) AS Nice_Question
FROM answer_features"""

_PROFILES = " UNION ALL ".join(
    f"""SELECT site_id, '{c}' AS feature, count(*) AS n, avg({c}::DOUBLE) AS mean,
  CASE WHEN count(*) > 1 AND min({c}) = max({c}) THEN 0.0::DOUBLE ELSE stddev_samp({c}::DOUBLE) END AS sd
FROM model_input GROUP BY site_id"""
    for c in MODEL_FEATURES
)
SITE_INPUT_PROFILE_SQL = f"WITH model_input AS ({MODEL_INPUT_SQL}) {_PROFILES}"

PREVIEW_FEATURES_SQL = f"""{_WITH}
SELECT * FROM answer_features
ORDER BY site_id COLLATE "C" ASC NULLS FIRST, AnswerId ASC NULLS FIRST, Score ASC NULLS FIRST,
  ViewCount ASC NULLS FIRST, BodyLength ASC NULLS FIRST, CommentCount ASC NULLS FIRST,
  FavoriteCount ASC NULLS FIRST, TimeSinceCreation ASC NULLS FIRST, SumCommentScore ASC NULLS FIRST,
  LinksCount ASC NULLS FIRST, AcceptedByOriginator ASC NULLS FIRST, Offensive ASC NULLS FIRST,
  Favorite ASC NULLS FIRST, UserId ASC NULLS FIRST, Reputation ASC NULLS FIRST,
  UserCreationDate ASC NULLS FIRST, Age ASC NULLS FIRST, AboutMeLength ASC NULLS FIRST,
  Views ASC NULLS FIRST, UpVotes ASC NULLS FIRST, DownVotes ASC NULLS FIRST, Suffrage ASC NULLS FIRST,
  Electorate ASC NULLS FIRST, Civic_Duty ASC NULLS FIRST, Explainer ASC NULLS FIRST,
  Refiner ASC NULLS FIRST, Nice_Question ASC NULLS FIRST
LIMIT 20"""

ORPHAN_ANSWERS_SQL = f"""{_WITH}
SELECT a.site_id, a.line_no, a.AnswerId, a.ParentId,
  CASE WHEN EXISTS (SELECT 1 FROM posts p WHERE p.site_id = a.site_id AND p.Id = a.ParentId
                    AND p.PostTypeId = 1 AND p.ClosedDate IS NOT NULL) THEN 'closed'
       WHEN EXISTS (SELECT 1 FROM posts p WHERE p.site_id = a.site_id AND p.Id = a.ParentId) THEN 'not_question'
       ELSE 'missing' END AS reason
FROM answers a
WHERE NOT EXISTS (SELECT 1 FROM open_questions q WHERE q.site_id = a.site_id AND q.QuestionId = a.ParentId)"""

UNKNOWN_AUTHOR_ANSWERS_SQL = f"""{_WITH}
SELECT site_id, count(*) AS answers, count(*) FILTER (WHERE UserId IS NULL) AS unknown_author,
  CAST(count(*) FILTER (WHERE UserId IS NULL) AS DOUBLE) / count(*) AS share
FROM answer_features GROUP BY site_id"""

LABEL_BALANCE_SQL = f"""{_WITH}
SELECT site_id, count(*) FILTER (WHERE AcceptedByOriginator = 0) AS none,
  count(*) FILTER (WHERE AcceptedByOriginator = 1) AS one,
  count(*) FILTER (WHERE AcceptedByOriginator >= 2) AS several,
  CAST(count(*) FILTER (WHERE AcceptedByOriginator >= 1) AS DOUBLE) / count(*) AS positive_share
FROM answer_features GROUP BY site_id"""

QUESTION_ANSWER_SUMMARY_SQL = f"""{_WITH},
q AS (SELECT site_id, QuestionId, min(QuestionCreationDate) AS created FROM open_questions GROUP BY ALL)
SELECT q.site_id, q.QuestionId, count(a.AnswerId) AS answers,
  count(a.AnswerId) FILTER (WHERE acc.AnswerId IS NOT NULL) AS accepted,
  min(a.AnswerCreationDate) - q.created AS first_delay
FROM q
LEFT JOIN answers a ON a.site_id = q.site_id AND a.ParentId = q.QuestionId
LEFT JOIN accepted acc ON acc.site_id = a.site_id AND acc.AnswerId = a.AnswerId
GROUP BY q.site_id, q.QuestionId, q.created"""

AUTHOR_ANSWER_STATS_SQL = f"""{_WITH}
SELECT a.site_id, a.OwnerUserId, count(*) AS answers, count(acc.AnswerId) AS accepted,
  CAST(sum(a.Score) AS BIGINT) AS total_score, avg(a.BodyLength) AS mean_body_length
FROM answers a LEFT JOIN accepted acc ON acc.site_id = a.site_id AND acc.AnswerId = a.AnswerId
GROUP BY a.site_id, a.OwnerUserId"""

TOP_ANSWERERS_SQL = f"""{_WITH},
stats AS (
  SELECT a.site_id, a.OwnerUserId, count(*) AS answers, count(acc.AnswerId) AS accepted
  FROM answers a LEFT JOIN accepted acc ON acc.site_id = a.site_id AND acc.AnswerId = a.AnswerId
  GROUP BY a.site_id, a.OwnerUserId
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY accepted DESC, answers DESC, OwnerUserId ASC) AS rank
  FROM stats WHERE accepted >= 1
)
SELECT site_id, CAST(rank AS INTEGER) AS rank, OwnerUserId, accepted, answers FROM ranked WHERE rank <= 10"""

VOTE_TYPE_DISTRIBUTION_SQL = f"""{_WITH}
SELECT site_id, VoteTypeId, count(*) AS votes, count(DISTINCT VotePostId) AS posts FROM votes GROUP BY ALL"""

DUPLICATE_ENTITY_IDS_SQL = f"""{_WITH}
SELECT site_id, 'post' AS entity, Id AS id, count(*) AS lines, count(DISTINCT line) = 1 AS identical
FROM posts_all WHERE reason IS NULL GROUP BY site_id, Id HAVING count(*) >= 2
UNION ALL
SELECT site_id, 'user', UserId, count(*), count(DISTINCT line) = 1
FROM users_all WHERE reason IS NULL GROUP BY site_id, UserId HAVING count(*) >= 2"""

ACCEPTED_ID_VS_VOTES_SQL = f"""{_WITH},
marked AS (SELECT site_id, AcceptedAnswerId AS PostId FROM posts WHERE PostTypeId = 1 AND AcceptedAnswerId IS NOT NULL),
voted AS (SELECT DISTINCT site_id, VotePostId AS PostId FROM votes WHERE VoteTypeId = 1),
sites AS (SELECT site_id FROM posts UNION SELECT site_id FROM votes),
m AS (
  SELECT site_id, count(*) AS marked,
    count(*) FILTER (WHERE EXISTS (SELECT 1 FROM voted v WHERE v.site_id = marked.site_id AND v.PostId = marked.PostId)) AS mv
  FROM marked GROUP BY site_id
),
v AS (
  SELECT site_id, count(*) AS voted,
    count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM marked k WHERE k.site_id = voted.site_id AND k.PostId = voted.PostId)) AS vnm
  FROM voted GROUP BY site_id
)
SELECT s.site_id, coalesce(m.marked, 0) AS marked, coalesce(m.mv, 0) AS marked_with_vote,
  coalesce(v.voted, 0) AS voted, coalesce(v.vnm, 0) AS voted_not_marked
FROM sites s LEFT JOIN m ON m.site_id = s.site_id LEFT JOIN v ON v.site_id = s.site_id"""

RESTRICT_TO_ANSWERERS_SQL = f"""{_WITH}
SELECT site_id, 'user' AS entity, line_no, UserId FROM users u
WHERE EXISTS (SELECT 1 FROM answers a WHERE a.site_id = u.site_id AND a.OwnerUserId = u.UserId)
UNION ALL
SELECT site_id, 'badge', line_no, BadgeUserId FROM badges b
WHERE EXISTS (SELECT 1 FROM answers a WHERE a.site_id = b.site_id AND a.OwnerUserId = b.BadgeUserId)"""

RESTRICT_TO_ANSWERS_SQL = f"""{_WITH}
SELECT site_id, 'comment' AS entity, line_no, CommentPostId AS PostId FROM comments c
WHERE EXISTS (SELECT 1 FROM answers a WHERE a.site_id = c.site_id AND a.AnswerId = c.CommentPostId)
UNION ALL
SELECT site_id, 'vote', line_no, VotePostId FROM votes v
WHERE EXISTS (SELECT 1 FROM answers a WHERE a.site_id = v.site_id AND a.AnswerId = v.VotePostId)
UNION ALL
SELECT site_id, 'postlink', line_no, LinkPostId FROM links l
WHERE EXISTS (SELECT 1 FROM answers a WHERE a.site_id = l.site_id AND a.AnswerId = l.LinkPostId)"""

DUMP_VALIDATION_SUMMARY_SQL = f"""WITH {ALL_SCANS},
current_all AS (
  SELECT 'post' AS entity, r.* FROM post_rows r
  UNION ALL SELECT 'user', r.* FROM user_rows r
  UNION ALL SELECT 'comment', r.* FROM comment_rows r
  UNION ALL SELECT 'vote', r.* FROM vote_rows r
  UNION ALL SELECT 'badge', r.* FROM badge_rows r
  UNION ALL SELECT 'postlink', r.* FROM postlink_rows r
),
latest AS (SELECT entity, site_id, max(dump_at) AS dump_at FROM current_all GROUP BY ALL),
cur AS (SELECT c.* FROM current_all c JOIN latest l USING (entity, site_id, dump_at)),
valid AS (
  SELECT 'post' AS entity, site_id, count(*) AS n FROM posts GROUP BY ALL
  UNION ALL SELECT 'user', site_id, count(*) FROM users GROUP BY ALL
  UNION ALL SELECT 'comment', site_id, count(*) FROM comments GROUP BY ALL
  UNION ALL SELECT 'vote', site_id, count(*) FROM votes GROUP BY ALL
  UNION ALL SELECT 'badge', site_id, count(*) FROM badges GROUP BY ALL
  UNION ALL SELECT 'postlink', site_id, count(*) FROM links GROUP BY ALL
),
counts AS (
  SELECT site_id, entity, max(dump_at) AS dump_at, count(*) AS lines,
    count(*) FILTER (WHERE starts_with(line, '  <row ')) AS row_lines
  FROM cur GROUP BY ALL
)
SELECT c.site_id, c.entity, c.dump_at, c.lines, c.row_lines, coalesce(v.n, 0) AS valid_rows,
  c.row_lines - coalesce(v.n, 0) AS rejected_rows
FROM counts c LEFT JOIN valid v USING (site_id, entity)"""

BADGE_NAME_VARIANTS_SQL = rf"""{_WITH},
folded AS (
  SELECT site_id, Name,
    trim(regexp_replace(regexp_replace(translate(lower(Name), 'àáâãäåèéêëìíîïòóôõöùúûüýÿçñ', 'aaaaaaeeeeiiiiooooouuuuyycn'),
      '[\p{{Cf}}\p{{Mn}}]', '', 'g'), '[\s\p{{Z}}]+', ' ', 'g')) AS f
  FROM badges
  WHERE Name NOT IN ('Suffrage', 'Electorate', 'Civic Duty', 'Explainer', 'Refiner', 'Nice Question')
),
canon AS (
  SELECT * FROM (VALUES ('suffrage', 'Suffrage'), ('electorate', 'Electorate'), ('civic duty', 'Civic Duty'),
    ('explainer', 'Explainer'), ('refiner', 'Refiner'), ('nice question', 'Nice Question')) t(f, badge)
)
SELECT site_id, Name, badge, count(*) AS lines FROM folded JOIN canon USING (f) GROUP BY ALL"""

COMMENT_COUNT_GAP_SQL = f"""{_WITH},
per_answer AS (SELECT site_id, CommentPostId AS AnswerId, count(*) AS n FROM comments GROUP BY ALL)
SELECT a.site_id, count(*) AS answers, CAST(sum(a.CommentCount) AS BIGINT) AS comment_count_total,
  CAST(sum(coalesce(p.n, 0)) AS BIGINT) AS comment_lines,
  count(*) FILTER (WHERE a.CommentCount <> coalesce(p.n, 0)) AS answers_with_gap
FROM answers a LEFT JOIN per_answer p ON p.site_id = a.site_id AND p.AnswerId = a.AnswerId
GROUP BY a.site_id"""

TRAIN_TEST_SPLIT_SQL = f"""{_WITH}
SELECT site_id, AnswerId,
  ('0x' || substr(md5('42:' || site_id || ':' || CAST(AnswerId AS VARCHAR)), 1, 8))::BIGINT < 0.8 * 4294967296 AS is_train
FROM answer_features"""

FEATURE_VECTORS_SQL = f"""{_WITH}
SELECT site_id, AnswerId, CAST(AcceptedByOriginator > 0 AS INTEGER) AS label,
  [CAST(Score AS DOUBLE), CAST(BodyLength AS DOUBLE), CAST(CommentCount AS DOUBLE), CAST(TimeSinceCreation AS DOUBLE),
   CAST(SumCommentScore AS DOUBLE), CAST(coalesce(UserCreationDate, 0) AS DOUBLE), CAST(coalesce(Age, 0) AS DOUBLE),
   CAST(coalesce(AboutMeLength, 0) AS DOUBLE), CAST(coalesce(Explainer, 0) AS DOUBLE),
   CAST(coalesce(Nice_Question, 0) AS DOUBLE)] AS features
FROM answer_features"""

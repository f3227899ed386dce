"""Reference SQL for the listing queries, written for DuckDB over ``archive_listing``."""

from __future__ import annotations

CATALOG_CTE = r"""catalog AS (
  SELECT CAST(line_no AS INTEGER) AS line_no, archive,
    split_part(archive, '.', 1) AS site,
    CASE WHEN regexp_matches(archive, '^(.*?\.com)-(.*).7z$')
         THEN regexp_extract(archive, '^(.*?\.com)-(.*).7z$', 1)
         ELSE archive[1:length(archive) - 3] END AS site_id,
    contains(archive, 'meta') AS is_meta
  FROM (SELECT line_no, regexp_extract(line, '^(.*?.(com|net|com-.*?).7z)', 1) AS archive FROM archive_listing)
  WHERE archive <> ''
)"""

KEYS_CTE = r"""files AS (
  SELECT * FROM (VALUES ('Posts.xml'), ('Users.xml'), ('Comments.xml'), ('Votes.xml'), ('Badges.xml'), ('PostLinks.xml')) t(file)
),
keys AS (
  SELECT c.line_no, c.archive, c.site_id, f.file,
    CASE WHEN c.is_meta THEN c.site || '_meta_' || f.file ELSE c.site || '_' || f.file END AS key
  FROM catalog c JOIN files f
    ON NOT regexp_matches(c.archive, '^(.*?\.com)-(.*).7z$')
    OR regexp_extract(c.archive, '^(.*?\.com)-(.*).7z$', 2) || '.xml' = f.file
)"""

ARCHIVE_CATALOG_SQL = f"WITH {CATALOG_CTE} SELECT * FROM catalog"

DUMP_FILE_KEYS_SQL = f"WITH {CATALOG_CTE}, {KEYS_CTE} SELECT * FROM keys"

SITE_KEY_COLLISIONS_SQL = f"""WITH {CATALOG_CTE}, {KEYS_CTE}
SELECT key, count(DISTINCT archive) AS archives, list_sort(list(DISTINCT archive)) AS archive_list
FROM keys GROUP BY key HAVING count(DISTINCT archive) >= 2"""

ARCHIVE_SIZES_SQL = rf"""WITH {CATALOG_CTE},
firsts AS (
  SELECT c.site_id, c.archive, arg_min(trim(split_part(l.line, chr(9), 3)), l.line_no) AS s
  FROM catalog c JOIN archive_listing l ON CAST(l.line_no AS INTEGER) = c.line_no
  GROUP BY c.site_id, c.archive
),
sized AS (
  SELECT site_id,
    CASE WHEN regexp_full_match(s, '([0-9]+|[0-9]{{1,3}}(,[0-9]{{3}})+)(\.[0-9]+)?[KMG]')
      THEN CAST(round(CAST(replace(s[1:length(s) - 1], ',', '') AS DECIMAL(38, 10))
           * CASE right(s, 1) WHEN 'K' THEN 1024 WHEN 'M' THEN 1048576 ELSE 1073741824 END, 0) AS BIGINT)
    END AS bytes
  FROM firsts
)
SELECT site_id, count(*) AS archives, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes,
  count(*) FILTER (WHERE bytes IS NULL) AS bad_sizes
FROM sized GROUP BY site_id"""

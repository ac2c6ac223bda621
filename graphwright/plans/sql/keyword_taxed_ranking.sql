WITH RECURSIVE links AS (
  SELECT src, targets FROM (
    SELECT regexp_replace(substr(value, 1, strpos(value, ': ') - 1), '^[ \t\n\x0B\x0C\r]+|[ \t\n\x0B\x0C\r]+$', '', 'g') AS src,
           regexp_extract_all(substr(value, strpos(value, ': ') + 2), '[^ \t\n\x0B\x0C\r]+') AS targets,
           strpos(value, ': ') AS p
    FROM link_lines)
  WHERE p > 0 AND src <> '' AND len(targets) > 0
),
titles AS (
  SELECT CAST(row_number() OVER (ORDER BY file_name, line_no) AS VARCHAR) AS id, value AS title
  FROM title_lines
),
occ AS (SELECT src, unnest(targets) AS dst, len(targets) AS k FROM links),
n AS (SELECT CAST(count(*) AS DOUBLE) AS n FROM links),
r(i, id, rank) AS (
  SELECT 0, src, 1 / n.n FROM links, n
  UNION ALL
  SELECT r.i + 1, o.dst, sum(r.rank / o.k) * 0.85 + (1 - 0.85) / n.n
  FROM r JOIN occ o ON r.id = o.src, n
  WHERE r.i < 25
  GROUP BY r.i, o.dst, n.n
),
t AS (SELECT r.id, r.rank, titles.title FROM r JOIN titles ON r.id = titles.id
      WHERE r.i = 25 AND contains(lower(replace(titles.title, chr(304), 'i' || chr(775))), 'surfing'))
SELECT id, rank, title, row_number() OVER (ORDER BY rank DESC, title DESC, id ASC) AS position FROM t

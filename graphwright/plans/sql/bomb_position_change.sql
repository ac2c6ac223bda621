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
  SELECT r.i + 1, o.dst, sum(r.rank / o.k)
  FROM r JOIN occ o ON r.id = o.src, n
  WHERE r.i < 25
  GROUP BY r.i, o.dst, n.n
),
occ_b AS (SELECT src, unnest(list_append(targets, '77')) AS dst, len(targets) + 1 AS k FROM links),
n_b AS (SELECT CAST(count(*) AS DOUBLE) AS n FROM links),
rb(i, id, rank) AS (
  SELECT 0, src, 1 / n_b.n FROM links, n_b
  UNION ALL
  SELECT rb.i + 1, o.dst, sum(rb.rank / o.k)
  FROM rb JOIN occ_b o ON rb.id = o.src, n_b
  WHERE rb.i < 25
  GROUP BY rb.i, o.dst, n_b.n
),
before AS (
  SELECT r.id, row_number() OVER (ORDER BY r.rank DESC, titles.title DESC, r.id ASC) AS position, r.rank
  FROM r JOIN titles ON r.id = titles.id WHERE r.i = 25
),
after AS (
  SELECT rb.id, row_number() OVER (ORDER BY rb.rank DESC, titles.title DESC, rb.id ASC) AS position, rb.rank
  FROM rb JOIN titles ON rb.id = titles.id WHERE rb.i = 25
)
SELECT '77' AS id,
       (SELECT position FROM before WHERE id = '77') AS position_before,
       (SELECT rank FROM before WHERE id = '77') AS rank_before,
       (SELECT position FROM after WHERE id = '77') AS position_after,
       (SELECT rank FROM after WHERE id = '77') AS rank_after

WITH links AS (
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
c AS (SELECT id, count(*) AS in_links FROM (SELECT DISTINCT src, unnest(targets) AS id FROM links) WHERE src <> id GROUP BY id),
t AS (SELECT c.id, titles.title, c.in_links FROM c JOIN titles ON c.id = titles.id)
SELECT id, title, in_links, row_number() OVER (ORDER BY in_links DESC, id ASC) AS position FROM t

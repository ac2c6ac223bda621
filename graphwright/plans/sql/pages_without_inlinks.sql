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
s AS (SELECT DISTINCT src AS id FROM links WHERE src NOT IN (SELECT unnest(targets) FROM links))
SELECT s.id, titles.title FROM s LEFT JOIN titles ON s.id = titles.id

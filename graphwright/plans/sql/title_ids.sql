WITH titles AS (
  SELECT CAST(row_number() OVER (ORDER BY file_name, line_no) AS VARCHAR) AS id, value AS title
  FROM title_lines
)
SELECT id, title FROM titles

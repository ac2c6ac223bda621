WITH titles AS (
  SELECT CAST(row_number() OVER (ORDER BY file_name, line_no) AS VARCHAR) AS id, value AS title
  FROM title_lines
)
SELECT title, count(*) AS lines, min(CAST(id AS BIGINT)) AS first_id FROM titles GROUP BY title HAVING count(*) > 1

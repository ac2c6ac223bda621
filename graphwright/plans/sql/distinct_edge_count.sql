WITH edges AS (
  SELECT t[1] AS src, t[2] AS dst, file_name
  FROM (SELECT file_name, regexp_extract_all(value, '[^ \t\n\x0B\x0C\r]+') AS t FROM follow_lines)
  WHERE len(t) >= 2
)
SELECT count(*) AS edges FROM (SELECT DISTINCT src, dst FROM edges)

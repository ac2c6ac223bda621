WITH edges AS (
  SELECT t[1] AS src, t[2] AS dst, file_name
  FROM (SELECT file_name, regexp_extract_all(value, '[^ \t\n\x0B\x0C\r]+') AS t FROM follow_lines)
  WHERE len(t) >= 2
),
d AS (
  SELECT 'out' AS direction, src AS id, count(*) AS degree FROM edges GROUP BY src
  UNION ALL
  SELECT 'in', dst, count(*) FROM edges GROUP BY dst
)
SELECT direction, degree, count(*) AS vertices FROM d GROUP BY direction, degree

WITH edges AS (
  SELECT t[1] AS src, t[2] AS dst, file_name
  FROM (SELECT file_name, regexp_extract_all(value, '[^ \t\n\x0B\x0C\r]+') AS t FROM follow_lines)
  WHERE len(t) >= 2
),
d AS (SELECT dst AS id, count(*) AS degree FROM edges GROUP BY dst)
SELECT id, degree AS degree_estimate FROM d WHERE degree >= 0.01 * (SELECT count(*) FROM edges)

WITH edges AS (
  SELECT t[1] AS src, t[2] AS dst, file_name
  FROM (SELECT file_name, regexp_extract_all(value, '[^ \t\n\x0B\x0C\r]+') AS t FROM follow_lines)
  WHERE len(t) >= 2
),
adj AS (SELECT DISTINCT src, dst FROM (SELECT src, dst FROM edges UNION ALL SELECT dst, src FROM edges)),
d AS (SELECT src, count(*) AS d FROM adj GROUP BY src)
SELECT CAST(coalesce(sum(d * (d - 1) / 2), 0) AS BIGINT) AS wedges FROM d

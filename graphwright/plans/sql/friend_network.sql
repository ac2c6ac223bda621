WITH edges AS (
  SELECT t[1] AS src, t[2] AS dst, file_name
  FROM (SELECT file_name, regexp_extract_all(value, '[^ \t\n\x0B\x0C\r]+') AS t FROM follow_lines)
  WHERE len(t) >= 2
),
pairs AS (
  SELECT CASE WHEN first THEN src ELSE dst END AS a, CASE WHEN first THEN dst ELSE src END AS b
  FROM (
    SELECT src, dst,
      CASE WHEN regexp_full_match(src, '[+-]?[0-9]+') AND regexp_full_match(dst, '[+-]?[0-9]+')
                AND TRY_CAST(src AS HUGEINT) <> TRY_CAST(dst AS HUGEINT)
           THEN TRY_CAST(src AS HUGEINT) < TRY_CAST(dst AS HUGEINT)
           ELSE src <= dst END AS first
    FROM edges)
)
SELECT a, b FROM pairs GROUP BY a, b HAVING count(*) > 1 ORDER BY a, b

WITH edges AS (
  SELECT t[1] AS src, t[2] AS dst, file_name
  FROM (SELECT file_name, regexp_extract_all(value, '[^ \t\n\x0B\x0C\r]+') AS t FROM follow_lines)
  WHERE len(t) >= 2
),
adj AS (SELECT DISTINCT src, dst FROM (SELECT src, dst FROM edges UNION ALL SELECT dst, src FROM edges) WHERE src <> dst),
mine AS (SELECT dst AS m FROM adj WHERE src = '1000000011')
SELECT adj.dst AS id, count(*) AS common
FROM mine JOIN adj ON mine.m = adj.src
WHERE adj.dst <> '1000000011' AND adj.dst NOT IN (SELECT m FROM mine)
GROUP BY adj.dst

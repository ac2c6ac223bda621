WITH RECURSIVE edges AS (
  SELECT t[1] AS src, t[2] AS dst, file_name
  FROM (SELECT file_name, regexp_extract_all(value, '[^ \t\n\x0B\x0C\r]+') AS t FROM follow_lines)
  WHERE len(t) >= 2
),
adj AS (SELECT DISTINCT src, dst FROM (SELECT src, dst FROM edges UNION ALL SELECT dst, src FROM edges) WHERE src <> dst),
p(id, hops) AS (
  SELECT dst, 1 FROM adj WHERE src = '1000000007'
  UNION
  SELECT adj.dst, p.hops + 1 FROM p JOIN adj ON p.id = adj.src WHERE p.hops < 8
)
SELECT id, CAST(min(hops) AS INTEGER) AS hops FROM p WHERE id <> '1000000007' GROUP BY id

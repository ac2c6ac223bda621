WITH RECURSIVE small AS (
  SELECT t[1] AS src, t[2] AS dst, file_name
  FROM (SELECT file_name, regexp_extract_all(value, '[^ \t\n\x0B\x0C\r]+') AS t FROM small_graph_lines)
  WHERE len(t) >= 2
),
adj AS (SELECT DISTINCT src, dst FROM (SELECT src, dst FROM small UNION ALL SELECT dst, src FROM small) WHERE src <> dst),
p(src, dst, hops) AS (
  SELECT src, dst, 1 FROM adj
  UNION
  SELECT p.src, adj.dst, p.hops + 1 FROM p JOIN adj ON p.dst = adj.src
  WHERE p.hops < 8 AND p.src <> adj.dst
),
mini AS (
  SELECT src AS a, dst AS b, CAST(min(hops) AS INTEGER) AS hops FROM p WHERE src < dst GROUP BY 1, 2
  UNION ALL
  SELECT DISTINCT src, src, 1 FROM small WHERE src = dst
)
SELECT 'stopped' AS stage, a, b, hops FROM mini WHERE hops <= 4
UNION ALL
SELECT 'resumed', a, b, hops FROM mini

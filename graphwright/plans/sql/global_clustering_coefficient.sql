WITH edges AS (
  SELECT t[1] AS src, t[2] AS dst, file_name
  FROM (SELECT file_name, regexp_extract_all(value, '[^ \t\n\x0B\x0C\r]+') AS t FROM follow_lines)
  WHERE len(t) >= 2
),
und AS (
  SELECT DISTINCT least(src, dst) AS u, greatest(src, dst) AS v FROM edges WHERE src <> dst
),
tri AS (
  SELECT x.u AS a, x.v AS b, y.v AS c
  FROM und x JOIN und y ON x.v = y.u JOIN und z ON z.u = x.u AND z.v = y.v
),
deg AS (
  SELECT id, count(*) AS neighbours FROM (SELECT u AS id FROM und UNION ALL SELECT v FROM und) GROUP BY id
),
w AS (SELECT CAST(coalesce(sum(neighbours * (neighbours - 1) / 2), 0) AS BIGINT) AS triples FROM deg)
SELECT (SELECT count(*) FROM tri) AS triangles, triples,
       CASE WHEN triples = 0 THEN NULL ELSE 3.0 * (SELECT count(*) FROM tri) / triples END AS coefficient
FROM w

WITH small AS (
  SELECT t[1] AS src, t[2] AS dst, file_name
  FROM (SELECT file_name, regexp_extract_all(value, '[^ \t\n\x0B\x0C\r]+') AS t FROM small_graph_lines)
  WHERE len(t) >= 2
),
recs AS (SELECT src, dst FROM small UNION ALL SELECT dst, src FROM small),
a AS (SELECT DISTINCT src, dst FROM recs)
SELECT r.src, a.dst, 2 AS hops FROM recs r JOIN a ON r.dst = a.src WHERE a.dst <> r.src

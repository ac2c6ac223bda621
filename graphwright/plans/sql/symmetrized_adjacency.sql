WITH small AS (
  SELECT t[1] AS src, t[2] AS dst, file_name
  FROM (SELECT file_name, regexp_extract_all(value, '[^ \t\n\x0B\x0C\r]+') AS t FROM small_graph_lines)
  WHERE len(t) >= 2
)
SELECT src, dst, 1 AS hops FROM small
UNION ALL
SELECT dst, src, 1 FROM small

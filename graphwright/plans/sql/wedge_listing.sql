WITH small AS (
  SELECT t[1] AS src, t[2] AS dst, file_name
  FROM (SELECT file_name, regexp_extract_all(value, '[^ \t\n\x0B\x0C\r]+') AS t FROM small_graph_lines)
  WHERE len(t) >= 2
),
adj AS (SELECT DISTINCT src, dst FROM (SELECT src, dst FROM small UNION ALL SELECT dst, src FROM small))
SELECT l.src AS a, l.dst AS center, r.dst AS b FROM adj l JOIN adj r ON l.dst = r.src WHERE l.src < r.dst

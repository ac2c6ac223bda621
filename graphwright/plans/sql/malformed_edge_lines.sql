SELECT file_name, value, CAST(len(t) AS INTEGER) AS tokens
FROM (SELECT file_name, value, regexp_extract_all(value, '[^ \t\n\x0B\x0C\r]+') AS t FROM follow_lines)
WHERE len(t) < 2

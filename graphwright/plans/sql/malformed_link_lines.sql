SELECT file_name, value,
  CASE WHEN strpos(value, ': ') = 0 THEN 'no_separator'
       WHEN regexp_replace(substr(value, 1, strpos(value, ': ') - 1), '^[ \t\n\x0B\x0C\r]+|[ \t\n\x0B\x0C\r]+$', '', 'g') = '' THEN 'no_source'
       ELSE 'no_targets' END AS reason
FROM link_lines
WHERE strpos(value, ': ') = 0
   OR regexp_replace(substr(value, 1, strpos(value, ': ') - 1), '^[ \t\n\x0B\x0C\r]+|[ \t\n\x0B\x0C\r]+$', '', 'g') = ''
   OR len(regexp_extract_all(substr(value, strpos(value, ': ') + 2), '[^ \t\n\x0B\x0C\r]+')) = 0

SELECT count(DISTINCT t) AS nodes
FROM (SELECT unnest(regexp_extract_all(value, '[^ \t\n\r\x0C]+')) AS t FROM follow_lines)

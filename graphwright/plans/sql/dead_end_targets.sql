WITH links AS (
  SELECT src, targets FROM (
    SELECT regexp_replace(substr(value, 1, strpos(value, ': ') - 1), '^[ \t\n\x0B\x0C\r]+|[ \t\n\x0B\x0C\r]+$', '', 'g') AS src,
           regexp_extract_all(substr(value, strpos(value, ': ') + 2), '[^ \t\n\x0B\x0C\r]+') AS targets,
           strpos(value, ': ') AS p
    FROM link_lines)
  WHERE p > 0 AND src <> '' AND len(targets) > 0
),
occ AS (SELECT unnest(targets) AS id FROM links)
SELECT id, count(*) AS occurrences FROM occ WHERE id NOT IN (SELECT src FROM links) GROUP BY id

WITH links AS (
  SELECT src, targets FROM (
    SELECT regexp_replace(substr(value, 1, strpos(value, ': ') - 1), '^[ \t\n\x0B\x0C\r]+|[ \t\n\x0B\x0C\r]+$', '', 'g') AS src,
           regexp_extract_all(substr(value, strpos(value, ': ') + 2), '[^ \t\n\x0B\x0C\r]+') AS targets,
           strpos(value, ': ') AS p
    FROM link_lines)
  WHERE p > 0 AND src <> '' AND len(targets) > 0
),
n AS (SELECT CAST(count(*) AS DOUBLE) AS n FROM links),
ranks AS (SELECT src AS id, 1 / n.n AS rank FROM links, n)
SELECT l.src, unnest(l.targets) AS id, r.rank / len(l.targets) AS share
FROM links l JOIN ranks r ON l.src = r.id

SELECT file_name, count(*) AS lines FROM follow_lines GROUP BY file_name

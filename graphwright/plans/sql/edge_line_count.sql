SELECT count(*) AS edges FROM follow_lines

-- DuckDB: per behavior file, valid, malformed, blank, header and repeated lines.
WITH l AS ({behavior_lines}),
o AS (
    SELECT *, row_number() OVER (PARTITION BY t ORDER BY file_name COLLATE "C", line_no) AS occ FROM l
)
SELECT file_name, count(*) AS lines,
       count(*) FILTER (WHERE valid) AS valid,
       count(*) FILTER (WHERE NOT valid) AS malformed,
       count(*) FILTER (WHERE t = '') AS blank,
       count(*) FILTER (WHERE trim(f[1], ' ') = 'user_id') AS header,
       count(*) FILTER (WHERE valid AND occ > 1) AS repeated
FROM o GROUP BY file_name

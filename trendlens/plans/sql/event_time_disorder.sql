-- DuckDB: per access-log file, lines behind the latest earlier time.
WITH r AS (SELECT file_name, line_no, ts_ms FROM ({access_requests})),
l AS (
    SELECT file_name,
           max(ts_ms) OVER (ORDER BY file_name COLLATE "C", line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev,
           ts_ms
    FROM r
), g AS (SELECT file_name, CASE WHEN prev IS NULL OR prev <= ts_ms THEN 0 ELSE (prev - ts_ms) // 1000 END AS lag FROM l)
SELECT file_name, count(*) AS valid, count(*) FILTER (WHERE lag > 60) AS behind_60,
       count(*) FILTER (WHERE lag > 300) AS behind_300, CAST(max(lag) AS BIGINT) AS max_lag_s
FROM g GROUP BY file_name

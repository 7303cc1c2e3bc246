-- DuckDB: per access-log file, line counts and first and last event time.
WITH v AS (SELECT file_name, line_no, method, event_time FROM ({access_requests}))
SELECT a.file_name, count(*) AS lines, count(v.line_no) AS valid, count(*) - count(v.line_no) AS malformed,
       count(*) FILTER (WHERE v.method = 'GET') AS get_requests,
       min(v.event_time) AS first_event, max(v.event_time) AS last_event
FROM access_log a LEFT JOIN v ON a.file_name = v.file_name AND a.line_no = v.line_no
GROUP BY a.file_name

-- DuckDB: responses, errors and bytes sent per URL and UTC hour, from log lines that go on after the URL.
WITH r AS (SELECT file_name, line_no, ts_ms, url FROM ({access_requests})),
f AS (
    SELECT DISTINCT file_name, line_no,
           string_split(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, ' ') AS f
    FROM access_log
)
SELECT make_timestamp((ts_ms // 3600000) * 3600 * 1000000) AS hour_start, url, count(*) AS responses,
       count(*) FILTER (WHERE f[9] BETWEEN '400' AND '499') AS client_errors,
       count(*) FILTER (WHERE f[9] BETWEEN '500' AND '599') AS server_errors,
       CAST(sum(CASE WHEN regexp_full_match(f[10], '[0-9]{1,15}') THEN CAST(f[10] AS BIGINT) ELSE 0 END) AS BIGINT) AS bytes
FROM r JOIN f USING (file_name, line_no) WHERE regexp_full_match(f[9], '[0-9]{3}') GROUP BY ALL

-- DuckDB: GET non-asset requests per URL per 10-minute window sliding by 5 s.
WITH r AS (
    SELECT url, ts_ms // 1000 AS ts_s FROM ({access_requests})
    WHERE method = 'GET' AND NOT regexp_full_match(url, '.+\.(css|js|png|ico|txt|jpg)')
)
SELECT make_timestamp((ts_s // 5 + i) * 5 * 1000000) AS window_end, url, count(*) AS cnt
FROM r, range(1, 121) AS w(i) GROUP BY ALL

-- DuckDB: requests, GET page requests and distinct URLs per 10-minute window sliding by 5 s.
WITH r AS (
    SELECT url, ts_ms // 1000 AS ts_s,
           method = 'GET' AND NOT regexp_full_match(url, '.+\.(css|js|png|ico|txt|jpg)') AS page
    FROM ({access_requests})
)
SELECT make_timestamp((ts_s // 5 + i) * 5 * 1000000) AS window_end, count(*) AS requests,
       count(*) FILTER (WHERE page) AS page_requests, count(DISTINCT url) AS urls
FROM r, range(1, 121) AS w(i) GROUP BY ALL

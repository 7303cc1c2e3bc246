-- DuckDB: visits that begin at, end at or see only a URL, per UTC day of their first request.
WITH r AS (
    SELECT ip, url, ts_ms // 1000 AS ts_s, file_name, line_no FROM ({access_requests})
    WHERE method = 'GET' AND NOT regexp_full_match(url, '.+\.(css|js|png|ico|txt|jpg)')
), g AS (
    SELECT *, row_number() OVER w AS place, ts_s - lag(ts_s) OVER w AS silent
    FROM r WINDOW w AS (PARTITION BY ip ORDER BY ts_s, file_name COLLATE "C", line_no)
), s AS (
    SELECT *, count(*) FILTER (WHERE silent > 1800) OVER (PARTITION BY ip ORDER BY place) AS nth FROM g
), v AS (
    SELECT CAST(make_timestamp(min(ts_s) * 1000000) AS DATE) AS day, arg_min(url, place) AS entry,
           arg_max(url, place) AS leave, count(DISTINCT url) = 1 AS single
    FROM s GROUP BY ip, nth
), e AS (
    SELECT day, entry AS url, 1 AS i, 0 AS o, CAST(single AS INTEGER) AS b FROM v
    UNION ALL SELECT day, leave, 0, 1, 0 FROM v
)
SELECT day, url, CAST(sum(i) AS BIGINT) AS entries, CAST(sum(o) AS BIGINT) AS exits, CAST(sum(b) AS BIGINT) AS bounces
FROM e GROUP BY ALL

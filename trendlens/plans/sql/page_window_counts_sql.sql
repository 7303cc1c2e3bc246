-- DuckDB: all requests per URL per 10-minute window sliding by 5 s, with bounds.
WITH r AS (SELECT url, ts_ms // 1000 AS ts_s FROM ({access_requests}))
SELECT url, count(*) AS cnt,
       make_timestamp(((ts_s // 5 + i) * 5 - 600) * 1000000) AS window_start,
       make_timestamp((ts_s // 5 + i) * 5 * 1000000) AS window_end
FROM r, range(1, 121) AS w(i) GROUP BY ALL

-- DuckDB: one text report per window of the hot-pages ranking.
WITH r AS (
    SELECT url, ts_ms // 1000 AS ts_s FROM ({access_requests})
    WHERE method = 'GET' AND NOT regexp_full_match(url, '.+\.(css|js|png|ico|txt|jpg)')
), c AS (
    SELECT (ts_s // 5 + i) * 5 AS end_s, url, count(*) AS cnt FROM r, range(1, 121) AS w(i) GROUP BY ALL
), k AS (
    SELECT *, row_number() OVER (PARTITION BY end_s ORDER BY cnt DESC, url COLLATE "C") AS row_num FROM c
)
SELECT make_timestamp(end_s * 1000000) AS window_end,
       repeat('=', 38) || chr(10) || 'windowEnd = '
       || strftime(make_timestamp(end_s * 1000000), '%Y-%m-%d %H:%M:%S') || '.0' || chr(10)
       || string_agg('url = ' || url || chr(10) || 'count = ' || CAST(cnt AS VARCHAR) || chr(10), '' ORDER BY row_num)
       AS report
FROM k WHERE row_num <= 3 GROUP BY end_s

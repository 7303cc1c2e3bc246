-- DuckDB: top 3 GET non-asset URLs per 10-minute window sliding by 5 s.
WITH r AS (
    SELECT url, ts_ms // 1000 AS ts_s FROM ({access_requests})
    WHERE method = 'GET' AND NOT regexp_full_match(url, '.+\.(css|js|png|ico|txt|jpg)')
), c AS (
    SELECT (ts_s // 5 + i) * 5 AS end_s, url, count(*) AS cnt FROM r, range(1, 121) AS w(i) GROUP BY ALL
), k AS (
    SELECT *, row_number() OVER (PARTITION BY end_s ORDER BY cnt DESC, url COLLATE "C") AS row_num FROM c
)
SELECT make_timestamp(end_s * 1000000) AS window_end, url, cnt, CAST(row_num AS INTEGER) AS row_num
FROM k WHERE row_num <= 3

-- DuckDB: top 5 client IPs by requests per 10-minute window sliding by 5 s.
WITH r AS (SELECT ip, ts_ms // 1000 AS ts_s FROM ({access_requests})),
c AS (
    SELECT (ts_s // 5 + i) * 5 AS end_s, ip, count(*) AS cnt FROM r, range(1, 121) AS w(i) GROUP BY ALL
), k AS (
    SELECT *, row_number() OVER (PARTITION BY end_s ORDER BY cnt DESC, ip COLLATE "C") AS row_num FROM c
)
SELECT make_timestamp(end_s * 1000000) AS window_end, ip, cnt, CAST(row_num AS INTEGER) AS row_num
FROM k WHERE row_num <= 5

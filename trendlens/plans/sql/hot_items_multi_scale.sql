-- DuckDB: top 5 viewed items at three window scales.
WITH s(size_s, slide_s) AS (VALUES (300, 60), (3600, 300), (86400, 3600)),
c AS (
    SELECT size_s, (CAST(floor(ts_s / slide_s) AS BIGINT) + i) * slide_s AS end_s, item_id, count(*) AS cnt
    FROM ({item_views}) AS v, s, range(1, 25) AS r(i)
    WHERE i <= size_s // slide_s
    GROUP BY ALL
), k AS (SELECT *, row_number() OVER (PARTITION BY size_s, end_s ORDER BY cnt DESC, item_id) AS row_num FROM c)
SELECT CAST(size_s AS INTEGER) AS size_s, make_timestamp(end_s * 1000000) AS window_end, item_id, cnt,
       CAST(row_num AS INTEGER) AS row_num
FROM k WHERE row_num <= 5

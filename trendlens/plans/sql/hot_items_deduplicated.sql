-- DuckDB: hot items over distinct events.
WITH d AS (SELECT DISTINCT user_id, item_id, category_id, behavior, ts_s FROM user_behavior),
c AS (
    SELECT (CAST(floor(ts_s / 300) AS BIGINT) + i) * 300 AS end_s, item_id, count(*) AS cnt
    FROM d, range(1, 13) AS r(i)
    WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts_s IS NOT NULL GROUP BY ALL
), k AS (SELECT *, row_number() OVER (PARTITION BY end_s ORDER BY cnt DESC, item_id) AS row_num FROM c)
SELECT make_timestamp(end_s * 1000000) AS window_end, item_id, cnt, CAST(row_num AS INTEGER) AS row_num
FROM k WHERE row_num <= 5

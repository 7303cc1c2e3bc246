-- DuckDB: top 5 items by views per 1-hour window sliding by 5 minutes,
-- ties by ascending item id.
WITH views AS (
    SELECT item_id, ts_s FROM user_behavior
    WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts_s IS NOT NULL
), counts AS (
    SELECT (CAST(floor(ts_s / 300) AS BIGINT) + i) * 300 AS end_s, item_id, count(*) AS cnt
    FROM views, range(1, 13) AS r(i)
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY end_s ORDER BY cnt DESC, item_id) AS row_num
    FROM counts
)
SELECT make_timestamp(end_s * 1000000) AS window_end, item_id, cnt, CAST(row_num AS INTEGER) AS row_num
FROM ranked WHERE row_num <= 5

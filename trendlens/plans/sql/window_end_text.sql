-- DuckDB: distinct window ends of the item counts with their report text.
WITH ends AS (
    SELECT DISTINCT (CAST(floor(ts_s / 300) AS BIGINT) + i) * 300 AS end_s
    FROM user_behavior, range(1, 13) AS r(i)
    WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts_s IS NOT NULL
)
SELECT make_timestamp(end_s * 1000000) AS window_end,
       strftime(make_timestamp(end_s * 1000000), '%Y-%m-%d %H:%M:%S') || '.0' AS text
FROM ends

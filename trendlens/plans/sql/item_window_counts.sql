-- DuckDB: views per item and 1-hour window sliding by 5 minutes.
-- Windows are enumerated arithmetically: a view at second t lies in the 12
-- windows ending at (floor(t/300)+i)*300, i = 1..12.
WITH views AS (
    SELECT item_id, ts_s FROM user_behavior
    WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts_s IS NOT NULL
)
SELECT make_timestamp((CAST(floor(ts_s / 300) AS BIGINT) + i) * 300 * 1000000) AS window_end,
       item_id,
       count(*) AS cnt
FROM views, range(1, 13) AS r(i)
GROUP BY ALL

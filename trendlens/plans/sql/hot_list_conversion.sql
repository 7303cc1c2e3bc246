-- DuckDB: views and buys per UTC day and rank of the item in the hot-items list shown at the time.
WITH e AS (
    SELECT ts_s, item_id, behavior FROM user_behavior
    WHERE behavior IN ('pv', 'buy') AND item_id IS NOT NULL AND ts_s IS NOT NULL
), h AS ({hot_items_s})
SELECT CAST(make_timestamp(ts_s * 1000000) AS DATE) AS day, CAST(coalesce(row_num, 0) AS INTEGER) AS row_num,
       count(*) FILTER (WHERE behavior = 'pv') AS views, count(*) FILTER (WHERE behavior = 'buy') AS buys
FROM e LEFT JOIN h ON h.end_s = e.ts_s // 300 * 300 AND h.item_id = e.item_id GROUP BY ALL

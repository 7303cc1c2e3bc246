-- DuckDB: one row per distinct event with its earliest landing file.
SELECT user_id, item_id, category_id, behavior, ts_s, min(file_no) AS file_no
FROM user_behavior GROUP BY user_id, item_id, category_id, behavior, ts_s

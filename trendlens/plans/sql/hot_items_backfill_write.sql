-- DuckDB: hot items with the UTC day of the window end.
SELECT CAST(make_timestamp(end_s * 1000000) AS DATE) AS day, make_timestamp(end_s * 1000000) AS window_end,
       item_id, cnt, CAST(row_num AS INTEGER) AS row_num
FROM ({hot_items_s})

-- DuckDB: hot-items rows whose item was not in the previous window's top 5.
WITH h AS ({hot_items_s})
SELECT make_timestamp(h.end_s * 1000000) AS window_end, h.item_id, h.cnt, CAST(h.row_num AS INTEGER) AS row_num
FROM h WHERE NOT EXISTS (SELECT 1 FROM h p WHERE p.end_s = h.end_s - 300 AND p.item_id = h.item_id)

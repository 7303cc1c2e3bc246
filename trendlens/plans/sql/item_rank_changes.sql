-- DuckDB: each hot-items row with the item's rank one window earlier.
WITH h AS ({hot_items_s})
SELECT make_timestamp(h.end_s * 1000000) AS window_end, h.item_id, CAST(h.row_num AS INTEGER) AS row_num,
       CAST(p.row_num AS INTEGER) AS prev_row_num, CAST(p.row_num - h.row_num AS INTEGER) AS rank_change
FROM h LEFT JOIN h p ON p.end_s = h.end_s - 300 AND p.item_id = h.item_id

-- DuckDB: runs of consecutive windows in which an item stays in the top 5.
WITH h AS ({hot_items_s}),
g AS (SELECT *, end_s // 300 - row_number() OVER (PARTITION BY item_id ORDER BY end_s) AS run FROM h)
SELECT item_id, make_timestamp(min(end_s) * 1000000) AS first_end, make_timestamp(max(end_s) * 1000000) AS last_end,
       count(*) AS windows, CAST(min(row_num) AS INTEGER) AS best_row_num
FROM g GROUP BY item_id, run

-- DuckDB: views, distinct items and top-5 share per sliding hour.
WITH c AS ({item_counts}),
t AS (SELECT end_s, sum(cnt) AS views, count(*) AS items FROM c GROUP BY end_s),
h AS (SELECT end_s, sum(cnt) AS top5_views FROM ({hot_items_s}) GROUP BY end_s)
SELECT make_timestamp(t.end_s * 1000000) AS window_end, CAST(views AS BIGINT) AS views, items,
       CAST(top5_views AS BIGINT) AS top5_views, top5_views / views AS top5_share
FROM t JOIN h USING (end_s)

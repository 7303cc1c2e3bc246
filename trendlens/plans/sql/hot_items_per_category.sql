-- DuckDB: top 3 viewed items within each category per UTC day.
WITH c AS (
    SELECT CAST(make_timestamp(ts_s * 1000000) AS DATE) AS day, category_id, item_id, count(*) AS cnt
    FROM ({item_views}) WHERE category_id IS NOT NULL GROUP BY ALL
), k AS (SELECT *, row_number() OVER (PARTITION BY day, category_id ORDER BY cnt DESC, item_id) AS row_num FROM c)
SELECT day, category_id, item_id, cnt, CAST(row_num AS INTEGER) AS row_num FROM k WHERE row_num <= 3

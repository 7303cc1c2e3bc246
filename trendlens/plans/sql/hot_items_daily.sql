-- DuckDB: top 10 viewed items per UTC day.
WITH c AS (
    SELECT CAST(make_timestamp(ts_s * 1000000) AS DATE) AS day, item_id, count(*) AS cnt
    FROM ({item_views}) GROUP BY ALL
), k AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY cnt DESC, item_id) AS row_num FROM c)
SELECT day, item_id, cnt, CAST(row_num AS INTEGER) AS row_num FROM k WHERE row_num <= 10

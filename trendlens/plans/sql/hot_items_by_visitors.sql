-- DuckDB: top 5 items per sliding hour by distinct viewing users.
WITH c AS (
    SELECT (CAST(floor(ts_s / 300) AS BIGINT) + i) * 300 AS end_s, item_id,
           count(DISTINCT user_id) AS visitors, count(*) AS views
    FROM ({item_views}) AS v, range(1, 13) AS r(i) GROUP BY ALL
), k AS (SELECT *, row_number() OVER (PARTITION BY end_s ORDER BY visitors DESC, item_id) AS row_num FROM c)
SELECT make_timestamp(end_s * 1000000) AS window_end, item_id, visitors, views, CAST(row_num AS INTEGER) AS row_num
FROM k WHERE row_num <= 5

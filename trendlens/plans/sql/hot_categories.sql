-- DuckDB: top 5 categories by views per sliding hour.
WITH c AS (
    SELECT (CAST(floor(ts_s / 300) AS BIGINT) + i) * 300 AS end_s, category_id, count(*) AS cnt
    FROM ({item_views}) AS v, range(1, 13) AS r(i) WHERE category_id IS NOT NULL GROUP BY ALL
), k AS (SELECT *, row_number() OVER (PARTITION BY end_s ORDER BY cnt DESC, category_id) AS row_num FROM c)
SELECT make_timestamp(end_s * 1000000) AS window_end, category_id, cnt, CAST(row_num AS INTEGER) AS row_num
FROM k WHERE row_num <= 5

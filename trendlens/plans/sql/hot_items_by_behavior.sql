-- DuckDB: top 5 items per sliding hour for each of the four behaviors.
WITH c AS (
    SELECT behavior, (CAST(floor(ts_s / 300) AS BIGINT) + i) * 300 AS end_s, item_id, count(*) AS cnt
    FROM user_behavior, range(1, 13) AS r(i)
    WHERE behavior IN ('pv', 'cart', 'fav', 'buy') AND item_id IS NOT NULL AND ts_s IS NOT NULL
    GROUP BY ALL
), k AS (SELECT *, row_number() OVER (PARTITION BY behavior, end_s ORDER BY cnt DESC, item_id) AS row_num FROM c)
SELECT behavior, make_timestamp(end_s * 1000000) AS window_end, item_id, cnt, CAST(row_num AS INTEGER) AS row_num
FROM k WHERE row_num <= 5

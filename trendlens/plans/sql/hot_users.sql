-- DuckDB: top 5 shoppers by events per sliding hour.
WITH c AS (
    SELECT (CAST(floor(ts_s / 300) AS BIGINT) + i) * 300 AS end_s, user_id, count(*) AS cnt
    FROM user_behavior, range(1, 13) AS r(i) WHERE ts_s IS NOT NULL GROUP BY ALL
), k AS (SELECT *, row_number() OVER (PARTITION BY end_s ORDER BY cnt DESC, user_id) AS row_num FROM c)
SELECT make_timestamp(end_s * 1000000) AS window_end, user_id, cnt, CAST(row_num AS INTEGER) AS row_num
FROM k WHERE row_num <= 5

-- DuckDB: per viewed item, the 5 other items that most shoppers buy 0 to 86400 s after a view of it.
WITH b AS (
    SELECT DISTINCT user_id, item_id, ts_s FROM user_behavior WHERE behavior = 'buy' AND item_id IS NOT NULL AND ts_s IS NOT NULL
), l AS (
    SELECT DISTINCT v.user_id, v.item_id, b.item_id AS bought_item_id
    FROM ({item_views}) v JOIN b ON b.user_id = v.user_id AND b.ts_s BETWEEN v.ts_s AND v.ts_s + 86400
    WHERE v.item_id <> b.item_id
), c AS (
    SELECT item_id, bought_item_id, count(*) AS buyers FROM l GROUP BY ALL
), k AS (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY buyers DESC, bought_item_id) AS row_num FROM c
)
SELECT item_id, bought_item_id, buyers, CAST(row_num AS INTEGER) AS row_num FROM k WHERE row_num <= 5

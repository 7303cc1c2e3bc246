-- DuckDB: per item and UTC day, counts of the four behaviors and distinct viewers and buyers.
SELECT CAST(make_timestamp(ts_s * 1000000) AS DATE) AS day, item_id,
       count(*) FILTER (WHERE behavior = 'pv') AS pv, count(*) FILTER (WHERE behavior = 'cart') AS cart,
       count(*) FILTER (WHERE behavior = 'fav') AS fav, count(*) FILTER (WHERE behavior = 'buy') AS buy,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'pv') AS viewers,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'buy') AS buyers
FROM user_behavior
WHERE item_id IS NOT NULL AND ts_s IS NOT NULL AND behavior IN ('pv', 'cart', 'fav', 'buy')
GROUP BY ALL

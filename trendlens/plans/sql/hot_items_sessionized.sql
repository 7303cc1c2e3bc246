-- DuckDB: top 5 viewed items per shopper session; more than 1800 s without a view ends a session.
WITH v AS (
    SELECT user_id, item_id, ts_s, ts_s - lag(ts_s) OVER (PARTITION BY user_id ORDER BY ts_s) AS silent FROM ({item_views})
), s AS (
    SELECT user_id, item_id, ts_s,
           count(*) FILTER (WHERE silent > 1800) OVER (PARTITION BY user_id ORDER BY ts_s RANGE UNBOUNDED PRECEDING) AS nth
    FROM v
), b AS (
    SELECT user_id, nth, min(ts_s) AS first_s, max(ts_s) AS last_s FROM s GROUP BY ALL
), c AS (
    SELECT user_id, nth, item_id, count(*) AS cnt FROM s GROUP BY ALL
), k AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, nth ORDER BY cnt DESC, item_id) AS row_num FROM c
)
SELECT user_id, make_timestamp(first_s * 1000000) AS session_start, make_timestamp(last_s * 1000000) AS session_end,
       item_id, cnt, CAST(row_num AS INTEGER) AS row_num
FROM k JOIN b USING (user_id, nth) WHERE row_num <= 5

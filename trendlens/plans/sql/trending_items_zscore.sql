-- DuckDB: item-hours far above the item's previous 24 hours.
WITH v AS ({item_views}),
h AS (SELECT ts_s // 3600 AS hr, item_id, count(*) AS cnt FROM v GROUP BY ALL),
f AS (SELECT min(ts_s) // 3600 AS first_h FROM v),
b AS (
    SELECT h.hr, h.item_id, h.cnt,
           coalesce((SELECT sum(p.cnt) FROM h p WHERE p.item_id = h.item_id AND p.hr BETWEEN h.hr - 24 AND h.hr - 1), 0) AS s,
           coalesce((SELECT sum(p.cnt * p.cnt) FROM h p WHERE p.item_id = h.item_id AND p.hr BETWEEN h.hr - 24 AND h.hr - 1), 0) AS q
    FROM h, f WHERE h.hr >= f.first_h + 24 AND h.cnt >= 20
), z AS (
    SELECT hr, item_id, cnt, s / 24.0 AS mean_prev, sqrt(greatest(q / 24.0 - (s / 24.0) * (s / 24.0), 0)) AS std_prev FROM b
)
SELECT make_timestamp(hr * 3600 * 1000000) AS hour_start, item_id, cnt, mean_prev, std_prev,
       (cnt - mean_prev) / std_prev AS z
FROM z WHERE std_prev > 0 AND (cnt - mean_prev) / std_prev >= 3

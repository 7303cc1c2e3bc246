-- Views per item and sliding hour, windows by their end in epoch seconds (shared fragment).
SELECT (CAST(floor(ts_s / 300) AS BIGINT) + i) * 300 AS end_s, item_id, count(*) AS cnt
FROM ({item_views}) AS v, range(1, 13) AS r(i)
GROUP BY ALL

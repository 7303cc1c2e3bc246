-- DuckDB: per candidate delay, views and view-window pairs lost to a watermark.
WITH m AS (
    SELECT f.file_no, (SELECT max(ts_s) FROM user_behavior u WHERE u.file_no < f.file_no) AS mark
    FROM (SELECT DISTINCT file_no FROM user_behavior) f
), d(delay_s) AS (VALUES (0), (60), (300), (3600), (86400)),
v AS (SELECT row_number() OVER () AS rid, x.ts_s, m.mark FROM ({item_views}) x JOIN m USING (file_no)),
per_view AS (
    SELECT d.delay_s, v.rid,
           count(*) FILTER (WHERE v.mark IS NOT NULL
                            AND (CAST(floor(v.ts_s / 300) AS BIGINT) + i) * 300 <= v.mark - d.delay_s) AS n_lost
    FROM v, d, range(1, 13) AS r(i)
    GROUP BY d.delay_s, v.rid
)
SELECT CAST(delay_s AS BIGINT) AS delay_s,
       count(*) FILTER (WHERE n_lost > 0) AS late_views,
       count(*) FILTER (WHERE n_lost = 12) AS dropped_views,
       CAST(sum(n_lost) AS BIGINT) AS lost_pairs
FROM per_view GROUP BY delay_s

-- DuckDB: per landing file, rows behind the largest time of earlier files.
WITH m AS (
    SELECT f.file_no, (SELECT max(ts_s) FROM user_behavior u WHERE u.file_no < f.file_no) AS mark
    FROM (SELECT DISTINCT file_no FROM user_behavior) f
)
SELECT CAST(u.file_no AS INTEGER) AS file_no, count(*) AS rows,
       count(*) FILTER (WHERE ts_s < mark) AS late_rows,
       count(*) FILTER (WHERE ts_s < mark AND behavior = 'pv') AS late_views,
       max(mark - ts_s) FILTER (WHERE ts_s < mark) AS max_lag_s
FROM user_behavior u JOIN m USING (file_no) GROUP BY u.file_no

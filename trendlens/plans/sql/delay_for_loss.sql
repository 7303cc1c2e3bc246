-- DuckDB: the smallest delay that loses at most a given share of the access-log lines.
WITH l AS (
    SELECT ts_ms, max(ts_ms) OVER (ORDER BY file_name COLLATE "C", line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
    FROM ({access_requests})
), g AS (SELECT CASE WHEN prev IS NULL OR prev <= ts_ms THEN 0 ELSE (prev - ts_ms) // 1000 END AS lag FROM l),
d AS (SELECT DISTINCT lag FROM g UNION SELECT 0),
t AS (SELECT lag, (SELECT count(*) FROM g WHERE g.lag > d.lag) AS lost, (SELECT count(*) FROM g) AS lines FROM d)
SELECT CAST(s AS INTEGER) AS loss_permille, lines, CAST(min(lag) AS BIGINT) AS delay_s
FROM t, unnest([1, 10, 50, 100]) AS p(s) WHERE lines > 0 AND 1000 * lost <= s * lines GROUP BY ALL

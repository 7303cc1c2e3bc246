-- DuckDB: one text report per window of the hot-items ranking.
WITH h AS ({hot_items_s})
SELECT make_timestamp(end_s * 1000000) AS window_end,
       repeat('=', 36) || chr(10) || string_agg(
           'windowEnd=' || strftime(make_timestamp(end_s * 1000000), '%Y-%m-%d %H:%M:%S') || '.0'
           || ', itemId=' || CAST(item_id AS VARCHAR) || ', count=' || CAST(cnt AS VARCHAR) || chr(10),
           '' ORDER BY row_num) AS report
FROM h GROUP BY end_s

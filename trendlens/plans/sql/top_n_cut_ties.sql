-- DuckDB: windows where the 5th and 6th items tie.
WITH c AS ({item_counts}),
k AS (SELECT *, row_number() OVER (PARTITION BY end_s ORDER BY cnt DESC, item_id) AS rn FROM c),
q AS (
    SELECT a.end_s, a.cnt AS cut_cnt FROM k a JOIN k b ON a.end_s = b.end_s AND a.rn = 5 AND b.rn = 6
    WHERE a.cnt = b.cnt
)
SELECT make_timestamp(q.end_s * 1000000) AS window_end, q.cut_cnt,
       count(*) AS tied_items, CAST(count(*) FILTER (WHERE k.rn <= 5) AS INTEGER) AS shown
FROM q JOIN k ON k.end_s = q.end_s AND k.cnt = q.cut_cnt
GROUP BY q.end_s, q.cut_cnt

-- Top 5 items per sliding hour, windows by their end in epoch seconds (shared fragment).
SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY end_s ORDER BY cnt DESC, item_id) AS row_num
    FROM ({item_counts})
) WHERE row_num <= 5

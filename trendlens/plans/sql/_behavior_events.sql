-- Valid behavior feed lines as typed events (shared fragment).
SELECT file_name, line_no,
       CAST(trim(f[1], ' ' || chr(9)) AS BIGINT) AS user_id,
       CAST(trim(f[2], ' ' || chr(9)) AS BIGINT) AS item_id,
       CAST(trim(f[3], ' ' || chr(9)) AS INTEGER) AS category_id,
       f[4] AS behavior,
       CAST(trim(f[5], ' ' || chr(9)) AS BIGINT) AS ts_s,
       make_timestamp(CAST(trim(f[5], ' ' || chr(9)) AS BIGINT) * 1000000) AS event_time
FROM ({behavior_lines}) WHERE valid

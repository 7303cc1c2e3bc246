-- Valid access-log lines as typed requests (shared fragment).
SELECT file_name, line_no, f[1] AS ip, f[2] AS user_id,
       epoch_ms(strptime(f[4], '%d/%m/%Y:%H:%M:%S') - INTERVAL 8 HOUR) AS ts_ms,
       strptime(f[4], '%d/%m/%Y:%H:%M:%S') - INTERVAL 8 HOUR AS event_time,
       f[6] AS method, f[7] AS url
FROM (
    SELECT file_name, line_no,
           string_split(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, ' ') AS f
    FROM access_log
)
WHERE len(f) >= 7 AND f[7] <> ''
  AND regexp_full_match(f[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
  AND try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') IS NOT NULL

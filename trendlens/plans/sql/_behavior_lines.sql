-- Every behavior feed line with its fields and whether it is valid (shared fragment).
SELECT file_name, line_no, line, t, f,
       len(f) >= 5
       AND regexp_full_match(trim(f[1], ' ' || chr(9)), '[+-]?[0-9]+') AND try_cast(trim(f[1], ' ' || chr(9)) AS BIGINT) IS NOT NULL
       AND regexp_full_match(trim(f[2], ' ' || chr(9)), '[+-]?[0-9]+') AND try_cast(trim(f[2], ' ' || chr(9)) AS BIGINT) IS NOT NULL
       AND regexp_full_match(trim(f[3], ' ' || chr(9)), '[+-]?[0-9]+') AND try_cast(trim(f[3], ' ' || chr(9)) AS INTEGER) IS NOT NULL
       AND regexp_full_match(trim(f[5], ' ' || chr(9)), '[+-]?[0-9]+') AND try_cast(trim(f[5], ' ' || chr(9)) AS BIGINT) IS NOT NULL
       AS valid
FROM (
    SELECT file_name, line_no, line, t, string_split(t, ',') AS f
    FROM (SELECT *, CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS t FROM behavior_log)
)

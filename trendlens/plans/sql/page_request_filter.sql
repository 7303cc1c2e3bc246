-- DuckDB: GET requests of URLs that are not static assets.
SELECT file_name, line_no, method, url FROM ({access_requests})
WHERE method = 'GET' AND NOT regexp_full_match(url, '.+\.(css|js|png|ico|txt|jpg)')

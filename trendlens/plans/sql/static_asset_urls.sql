-- DuckDB: distinct URLs, static-asset flag and request count.
SELECT url, regexp_full_match(url, '.+\.(css|js|png|ico|txt|jpg)') AS is_asset, count(*) AS requests
FROM ({access_requests}) GROUP BY url

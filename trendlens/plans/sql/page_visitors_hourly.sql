-- DuckDB: requests and distinct client IPs per URL and UTC hour.
SELECT make_timestamp((ts_ms // 3600000) * 3600 * 1000000) AS hour_start, url,
       count(*) AS requests, count(DISTINCT ip) AS visitors
FROM ({access_requests}) GROUP BY ALL

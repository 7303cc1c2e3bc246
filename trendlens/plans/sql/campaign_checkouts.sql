-- DuckDB: clicks on tagged links per UTC day, campaign and page, with the checkouts credited to the latest click.
WITH r AS (
    SELECT ip, ts_ms, file_name, line_no, split_part(url, '?', 1) AS page,
           regexp_extract(substr(url, length(split_part(url, '?', 1)) + 2), '(^|&)(utm_source|ref)=([^&]+)', 3) AS campaign
    FROM ({access_requests})
    WHERE method = 'GET' AND NOT regexp_full_match(url, '.+\.(css|js|png|ico|txt|jpg)')
), c AS (
    SELECT *, last_value(CASE WHEN campaign <> '' THEN {'t': ts_ms, 'c': campaign, 'p': page} END IGNORE NULLS) OVER (
        PARTITION BY ip ORDER BY ts_ms, file_name COLLATE "C", line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
    ) AS click FROM r
), e AS (
    SELECT ts_ms AS t, campaign, page, 1 AS clicks, 0 AS checkouts FROM r WHERE campaign <> ''
    UNION ALL
    SELECT click.t, click.c, click.p, 0, 1 FROM c WHERE page = '/checkout' AND ts_ms - click.t <= 86400000
)
SELECT CAST(make_timestamp(t * 1000) AS DATE) AS day, campaign, page,
       CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(checkouts) AS BIGINT) AS checkouts
FROM e GROUP BY ALL

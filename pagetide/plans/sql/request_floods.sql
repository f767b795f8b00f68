WITH by_url AS (
    SELECT
        client, date_trunc('minute', requested_at) AS minute_start, url,
        count(*) AS hits, count(*) FILTER (http_status >= 400) AS failures
    FROM first_records
    WHERE client IS NOT NULL AND requested_at IS NOT NULL
    GROUP BY ALL
)
SELECT
    client,
    minute_start,
    sum(hits)::BIGINT AS requests,
    count(url) AS distinct_urls,
    first(url ORDER BY hits DESC, url) FILTER (url IS NOT NULL) AS top_url,
    sum(failures)::BIGINT AS failed_requests
FROM by_url
GROUP BY ALL
HAVING requests >= 30

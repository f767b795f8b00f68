SELECT
    hour_start, projectcode, pagename,
    count(*) AS pageviews, coalesce(sum(bytes), 0)::BIGINT AS bytes
FROM dated_requests
WHERE NOT regexp_matches(projectcode || pagename, '[ \r\n]')
GROUP BY ALL

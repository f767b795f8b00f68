SELECT *, date_trunc('hour', requested_at) AS hour_start
FROM extract_page_requests
WHERE requested_at IS NOT NULL

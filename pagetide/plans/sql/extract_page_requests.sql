SELECT
    request_id, requested_at, received_at, client,
    regexp_extract(url, address, 1) AS projectcode, regexp_extract(url, address, 2) AS pagename,
    bytes
FROM (SELECT *, '^http://([^.]+)\.encyclo\.example/page/([^?]+)' AS address FROM access_log)
WHERE regexp_matches(url, address)

SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN original < page_id THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN original < page_id THEN original END AS refers_to
FROM (
    SELECT *, CASE WHEN payload_bytes >= 100
                   THEN min(page_id) OVER (PARTITION BY payload_digest) END AS original
    FROM (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
               sha256(coalesce(html, '')) AS payload_digest
        FROM pages
    )
)

SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(squeezed) AS text_sha256
FROM (
    SELECT doc_id, squeezed,
           first_value(doc_id) OVER (PARTITION BY squeezed ORDER BY points DESC, doc_id) AS keep_id,
           count(*) OVER (PARTITION BY squeezed) AS group_size
    FROM (
        SELECT doc_id, length(coalesce(text, '')) AS points,
               regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS squeezed
        FROM documents
    )
)

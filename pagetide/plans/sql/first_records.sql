SELECT DISTINCT ON (request_id) * FROM access_log ORDER BY received_at

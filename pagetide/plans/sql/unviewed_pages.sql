SELECT page_id, projectcode, page_namespace, page_title, page_is_redirect, page_len
FROM page_dump ANTI JOIN decoded_counts USING (projectcode, page_title)

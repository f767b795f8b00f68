SELECT
    projectcode, page_title, page_id, page_namespace, page_is_redirect,
    sum(pageviews)::BIGINT AS pageviews, count(DISTINCT raw) AS spellings
FROM decoded_counts LEFT JOIN current_pages USING (projectcode, page_title)
GROUP BY ALL

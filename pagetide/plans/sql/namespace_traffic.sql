SELECT
    month_start, projectcode, page_namespace,
    sum(pageviews)::BIGINT AS pageviews,
    count(DISTINCT page_id) AS pages,
    sum(if(page_is_redirect, pageviews, 0))::BIGINT AS redirect_pageviews
FROM decoded_counts JOIN current_pages USING (projectcode, page_title)
GROUP BY ALL

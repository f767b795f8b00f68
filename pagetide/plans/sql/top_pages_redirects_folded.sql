WITH credited AS (
    SELECT
        month_start,
        coalesce(final_page_id, page_id) AS page_id,
        sum(pageviews)::BIGINT AS pageviews,
        sum(if(status IS NULL, 0, pageviews))::BIGINT AS redirected_pageviews
    FROM decoded_counts
    JOIN current_pages USING (projectcode, page_title)
    LEFT JOIN resolve_redirects USING (page_id)
    WHERE status IS NULL OR status = 'resolved'
    GROUP BY 1, 2
)
SELECT
    month_start, page_id, projectcode, page_title, pageviews, redirected_pageviews,
    dense_rank() OVER (PARTITION BY month_start ORDER BY pageviews DESC)::INTEGER AS month_rank
FROM credited JOIN page_dump USING (page_id)
WHERE page_namespace = 0
QUALIFY month_rank <= 200

WITH wanted AS (
    SELECT
        projectcode, page_title,
        sum(pageviews)::BIGINT AS pageviews, count(DISTINCT hour_start::DATE) AS days_requested
    FROM decoded_counts ANTI JOIN page_dump USING (projectcode, page_title)
    WHERE page_title <> ''
    GROUP BY ALL
)
SELECT *, dense_rank() OVER (PARTITION BY projectcode ORDER BY pageviews DESC)::INTEGER AS wanted_rank
FROM wanted
QUALIFY wanted_rank <= 25

WITH monthly AS (
    SELECT
        month_start, projectcode, replace(page_title, ' ', '_') AS page_title,
        max(bytes) AS bytes, sum(pageviews)::BIGINT AS pageviews
    FROM decoded_counts
    GROUP BY 1, 2, 3
)
SELECT *, dense_rank() OVER (PARTITION BY month_start ORDER BY pageviews DESC)::INTEGER AS month_rank
FROM monthly
QUALIFY month_rank <= 200

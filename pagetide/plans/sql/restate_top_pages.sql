WITH on_time AS (
    SELECT view_date, projectcode, pagename, sum(pageviews)::BIGINT AS old_pageviews
    FROM cleaned_counts
    WHERE delivered_at < view_date + INTERVAL 26 HOUR
    GROUP BY ALL
),
old_lists AS (
    SELECT *, dense_rank() OVER (PARTITION BY view_date ORDER BY old_pageviews DESC)::INTEGER AS old_rank
    FROM on_time
    QUALIFY old_rank <= 200
)
SELECT
    view_date, projectcode, pagename,
    CASE WHEN old_rank IS NULL THEN 'inserted' WHEN day_rank IS NULL THEN 'deleted' ELSE 'updated' END
        AS change,
    old_rank, day_rank AS new_rank, old_pageviews, pageviews AS new_pageviews
FROM old_lists FULL JOIN daily_lists USING (view_date, projectcode, pagename)
WHERE old_rank IS DISTINCT FROM day_rank OR old_pageviews IS DISTINCT FROM pageviews

WITH counted AS (
    SELECT hour_start, projectcode, sum(pageviews) AS views FROM parse_count_lines GROUP BY ALL
),
logged AS (
    SELECT hour_start, projectcode, sum(pageviews) AS views FROM snapshot_counts GROUP BY ALL
)
SELECT
    hour_start,
    projectcode,
    coalesce(counted.views, 0)::BIGINT AS counted_views,
    coalesce(logged.views, 0)::BIGINT AS logged_views,
    logged_views / nullif(counted_views, 0) AS coverage
FROM counted FULL JOIN logged USING (hour_start, projectcode)
WHERE hour_start IN (SELECT hour_start FROM counted INTERSECT SELECT hour_start FROM logged)

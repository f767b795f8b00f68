WITH pages AS (
    SELECT DISTINCT projectcode, pagename, date_trunc('month', view_date)::DATE AS month_start
    FROM daily_totals
),
grid AS (
    SELECT *, month_start + unnest(range(day(last_day(month_start))))::INTEGER AS view_date
    FROM pages
)
SELECT
    projectcode,
    pagename,
    month_start,
    list(coalesce(pageviews, no_views) ORDER BY view_date) AS daily_views,
    sum(pageviews)::BIGINT AS pageviews
FROM grid
LEFT JOIN daily_totals USING (projectcode, pagename, view_date)
LEFT JOIN (SELECT DISTINCT view_date, 0 AS no_views FROM daily_totals) USING (view_date)
GROUP BY ALL

WITH compared AS (
    SELECT *, coalesce(sum(pageviews) OVER week, 0) AS earlier
    FROM daily_totals
    WINDOW week AS (
        PARTITION BY projectcode, pagename
        ORDER BY view_date RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
)
SELECT
    view_date, projectcode, pagename, pageviews,
    earlier * hours / earlier_hours AS expected,
    pageviews - expected AS gain,
    row_number() OVER best::INTEGER AS trend_rank
FROM compared JOIN weekly_coverage USING (view_date)
WHERE pageviews > 0 AND pageviews * earlier_hours >= 2 * earlier * hours
WINDOW best AS (
    PARTITION BY view_date
    ORDER BY pageviews * earlier_hours - earlier * hours DESC, projectcode, pagename
)
QUALIFY trend_rank <= 25

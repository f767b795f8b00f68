WITH spans AS (
    SELECT
        ends.view_date, projectcode, pagename,
        sum(pageviews)::BIGINT AS pageviews, max(bytes) AS bytes
    FROM (SELECT DISTINCT view_date FROM daily_totals) AS ends
    JOIN daily_totals AS days ON days.view_date BETWEEN ends.view_date - 6 AND ends.view_date
    GROUP BY ALL
)
SELECT *, dense_rank() OVER (PARTITION BY view_date ORDER BY pageviews DESC)::INTEGER AS week_rank
FROM spans
QUALIFY week_rank <= 200

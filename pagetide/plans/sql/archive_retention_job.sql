WITH aged AS (
    SELECT *, CASE
        WHEN date_diff('day', view_date, max(view_date) OVER ()) < 14 THEN 'hour'
        WHEN date_diff('month', view_date, max(view_date) OVER ()) < 3 THEN 'day'
        ELSE 'month'
    END AS granularity
    FROM cleaned_counts
)
SELECT
    granularity, date_trunc(granularity, hour_start)::TIMESTAMP AS period_start,
    projectcode, pagename, sum(pageviews)::BIGINT AS pageviews, max(bytes) AS bytes
FROM aged
GROUP BY ALL

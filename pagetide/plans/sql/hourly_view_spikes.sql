WITH coverage AS (
    SELECT hour_start, count(*) OVER before::INTEGER AS baseline_hours
    FROM collected_hours
    WINDOW before AS (
        ORDER BY hour_start RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING
    )
),
compared AS (
    SELECT *, coalesce(sum(pageviews) OVER before, 0) AS earlier
    FROM hourly_totals
    WINDOW before AS (
        PARTITION BY projectcode, pagename
        ORDER BY hour_start RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING
    )
)
SELECT
    hour_start, projectcode, pagename, pageviews,
    earlier / baseline_hours AS baseline, baseline_hours
FROM compared JOIN coverage USING (hour_start)
WHERE baseline_hours >= 12 AND pageviews >= 1000 AND pageviews::HUGEINT * baseline_hours >= 10 * earlier

SELECT
    projectcode,
    pagename,
    min(hour_start) AS first_hour,
    max(hour_start) AS last_hour,
    count(*) AS active_hours,
    count(DISTINCT hour_start::DATE) AS active_days,
    sum(pageviews)::BIGINT AS pageviews,
    first(hour_start ORDER BY pageviews DESC, hour_start) AS peak_hour,
    max(pageviews) AS peak_pageviews
FROM hourly_totals
GROUP BY ALL

WITH shifted AS (
    SELECT *, hour_start + to_hours(coalesce(utc_offset_hours, 0)) AS local_time
    FROM project_hour_grid LEFT JOIN project_codes USING (projectcode)
)
SELECT
    projectcode,
    isodow(local_time)::INTEGER AS local_weekday,
    hour(local_time)::INTEGER AS local_hour,
    count(*) AS collected_hours,
    sum(pageviews)::BIGINT AS pageviews,
    avg(pageviews) AS mean_pageviews
FROM shifted
GROUP BY ALL

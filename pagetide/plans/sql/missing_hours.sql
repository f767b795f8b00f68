SELECT
    hour_start + INTERVAL 1 HOUR AS first_missing,
    following - INTERVAL 1 HOUR AS last_missing,
    date_diff('hour', hour_start, following) - 1 AS hours_missing
FROM (SELECT *, lead(hour_start) OVER (ORDER BY hour_start) AS following FROM collected_hours)
WHERE hours_missing > 0

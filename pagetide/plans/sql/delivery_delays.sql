WITH deliveries AS (
    SELECT DISTINCT file_path, delivered_at, hour_start
    FROM count_lines JOIN file_periods USING (file_path)
    WHERE hour_start IS NOT NULL
),
delayed AS (
    SELECT *, (epoch_us(delivered_at) - epoch_us(hour_start)) / 60e6 - 60 AS delay FROM deliveries
)
SELECT
    hour_start::DATE AS view_date,
    count(*) AS deliveries,
    count(*) - count(DISTINCT split_part(file_path, '/', -1)) AS resent_deliveries,
    median(delay) AS median_delay_minutes,
    max(delay) AS max_delay_minutes,
    max(delivered_at) AS settled_at
FROM delayed
GROUP BY ALL

WITH stamped AS (
    SELECT DISTINCT
        file_path,
        regexp_extract(file_path, '(\d{8}-(?:[01]\d|2[0-3]))\d{4}(\.gz)?$', 1) AS stamp
    FROM count_lines
),
dated AS (
    SELECT file_path, if(stamp LIKE '0000%', NULL, try_strptime(stamp, '%Y%m%d-%H')) AS hour_start
    FROM stamped
)
SELECT
    file_path,
    strftime(hour_start, '%Y') AS year,
    strftime(hour_start, '%m') AS month,
    strftime(hour_start, '%d') AS day,
    strftime(hour_start, '%H') AS hour,
    hour_start,
    date_trunc('day', hour_start)::TIMESTAMP AS day_start,
    date_trunc('month', hour_start)::TIMESTAMP AS month_start,
    date_trunc('year', hour_start)::TIMESTAMP AS year_start
FROM dated

WITH split AS (
    SELECT file_path, delivered_at, line, hour_start, string_split(line, ' ') AS fields
    FROM count_lines JOIN file_periods USING (file_path)
)
SELECT
    * EXCLUDE (fields),
    fields[1] AS projectcode,
    fields[2] AS pagename,
    if(regexp_full_match(fields[3], '[+-]?\d+'), try_cast(fields[3] AS BIGINT), NULL) AS pageviews,
    if(regexp_full_match(fields[4], '[+-]?\d+'), try_cast(fields[4] AS BIGINT), NULL) AS bytes,
    CASE
        WHEN hour_start IS NULL THEN 'bad_file_name'
        WHEN len(fields) < 4 THEN 'too_few_fields'
        WHEN pageviews IS NULL THEN 'bad_pageviews'
        WHEN bytes IS NULL THEN 'bad_bytes'
    END AS reason
FROM split

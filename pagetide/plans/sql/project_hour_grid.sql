-- Every project's views in every collected hour, 0 where it has no line.
WITH grid AS (
    SELECT projectcode, unnest((SELECT list(hour_start) FROM collected_hours)) AS hour_start
    FROM (SELECT DISTINCT projectcode FROM parse_count_lines)
)
SELECT projectcode, hour_start, coalesce(sum(pageviews), 0)::BIGINT AS pageviews
FROM grid LEFT JOIN parse_count_lines USING (projectcode, hour_start)
GROUP BY ALL

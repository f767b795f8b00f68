WITH in_force AS (
    SELECT DISTINCT ON (split_part(file_path, '/', -1)) file_path, delivered_at
    FROM count_lines
    ORDER BY delivered_at DESC, file_path DESC
)
SELECT view_date, projectcode, pagename, sum(pageviews)::BIGINT AS pageviews, max(bytes) AS bytes
FROM cleaned_counts JOIN in_force USING (file_path, delivered_at)
GROUP BY ALL

SELECT
    pagename, projectcode, year, month,
    max(bytes) AS bytes, sum(pageviews)::BIGINT AS pageviews, max(delivered_at) AS last_delivered_at
FROM cleaned_counts JOIN file_periods USING (file_path)
GROUP BY ALL

SELECT
    pagename, projectcode, year, month, day,
    max(bytes) AS bytes, sum(pageviews)::BIGINT AS pageviews
FROM cleaned_counts JOIN file_periods USING (file_path)
GROUP BY ALL

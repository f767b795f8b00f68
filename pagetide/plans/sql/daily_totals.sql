SELECT view_date, projectcode, pagename, sum(pageviews)::BIGINT AS pageviews, max(bytes) AS bytes
FROM cleaned_counts
GROUP BY ALL

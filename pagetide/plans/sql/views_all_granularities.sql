SELECT
    granularity, date_trunc(granularity, hour_start)::TIMESTAMP AS period_start,
    projectcode, pagename, max(bytes) AS bytes, sum(pageviews)::BIGINT AS pageviews
FROM (SELECT *, unnest(['hour', 'day', 'month', 'year']) AS granularity FROM cleaned_counts)
GROUP BY ALL

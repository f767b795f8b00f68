SELECT
    year,
    month,
    pagename,
    count(*) AS projects,
    sum(pageviews)::BIGINT AS pageviews,
    first(projectcode ORDER BY pageviews DESC, projectcode) AS top_projectcode,
    max(pageviews) AS top_pageviews
FROM views_by_month
WHERE pagename <> ''
GROUP BY ALL
HAVING projects > 1

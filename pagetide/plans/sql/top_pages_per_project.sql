SELECT
    year, month, projectcode, pagename, bytes, pageviews,
    dense_rank() OVER project::INTEGER AS project_rank
FROM views_by_month
WINDOW project AS (PARTITION BY year, month, projectcode ORDER BY pageviews DESC)
QUALIFY project_rank <= 25

WITH running AS (
    SELECT
        year, month, pageviews AS views,
        dense_rank() OVER descending AS place,
        count(*) OVER (descending ROWS UNBOUNDED PRECEDING) AS pages_so_far,
        sum(pageviews) OVER (descending ROWS UNBOUNDED PRECEDING) AS views_so_far,
        sum(pageviews) OVER (PARTITION BY year, month) AS total
    FROM views_by_month
    WHERE pageviews > 0
    WINDOW descending AS (PARTITION BY year, month ORDER BY pageviews DESC)
)
SELECT
    year,
    month,
    count(*) AS pages,
    sum(views)::BIGINT AS pageviews,
    sum(views) FILTER (place <= 200) / sum(views) AS top_share,
    min(pages_so_far) FILTER (2 * views_so_far >= total) AS pages_for_half,
    min(pages_so_far) FILTER (10 * views_so_far >= 9 * total) AS pages_for_nine_tenths,
    count(*) FILTER (views = 1) AS single_view_pages
FROM running
GROUP BY ALL

SELECT *, dense_rank() OVER period::INTEGER AS day_rank
FROM views_by_day
WINDOW period AS (PARTITION BY year, month, day ORDER BY pageviews DESC)
QUALIFY day_rank <= 200

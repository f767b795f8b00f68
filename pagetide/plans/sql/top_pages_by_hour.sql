SELECT *, dense_rank() OVER period::INTEGER AS hour_rank
FROM views_by_hour
WINDOW period AS (PARTITION BY year, month, day, hour ORDER BY pageviews DESC)
QUALIFY hour_rank <= 200

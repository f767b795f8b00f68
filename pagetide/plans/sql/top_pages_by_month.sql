SELECT *, dense_rank() OVER (PARTITION BY year, month ORDER BY pageviews DESC)::INTEGER AS month_rank
FROM views_by_month
QUALIFY month_rank <= 200

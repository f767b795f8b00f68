SELECT *, dense_rank() OVER (PARTITION BY year ORDER BY pageviews DESC)::INTEGER AS year_rank
FROM views_by_year
QUALIFY year_rank <= 200

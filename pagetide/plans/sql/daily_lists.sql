SELECT *, dense_rank() OVER (PARTITION BY view_date ORDER BY pageviews DESC)::INTEGER AS day_rank
FROM daily_totals
QUALIFY day_rank <= 200

SELECT *, dense_rank() OVER (PARTITION BY view_date ORDER BY pageviews DESC)::INTEGER AS term_rank
FROM daily_term_views
QUALIFY term_rank <= 200

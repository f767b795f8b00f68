WITH numbered AS (
    SELECT *, view_date - row_number() OVER page::INTEGER AS streak
    FROM daily_lists
    WHERE day_rank <= 25
    WINDOW page AS (PARTITION BY projectcode, pagename ORDER BY view_date)
)
SELECT
    projectcode,
    pagename,
    min(view_date) AS first_date,
    max(view_date) AS last_date,
    count(*)::INTEGER AS streak_days,
    min(day_rank) AS best_rank,
    sum(pageviews)::BIGINT AS pageviews
FROM numbered
GROUP BY projectcode, pagename, streak

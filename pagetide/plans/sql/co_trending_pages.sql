WITH complete AS (SELECT view_date FROM collected_hours GROUP BY view_date HAVING count(*) = 24),
grid AS (
    SELECT *, unnest((SELECT list(view_date) FROM complete)) AS view_date
    FROM (SELECT DISTINCT projectcode, pagename FROM daily_lists)
),
series AS (
    SELECT projectcode, pagename, view_date, coalesce(pageviews, 0) AS views
    FROM grid LEFT JOIN daily_totals USING (projectcode, pagename, view_date)
    WINDOW page AS (PARTITION BY projectcode, pagename)
    QUALIFY count(pageviews) OVER page >= 7 AND min(views) OVER page < max(views) OVER page
),
pairs AS (
    SELECT
        own.projectcode, own.pagename,
        other.projectcode AS other_projectcode, other.pagename AS other_pagename,
        corr(own.views, other.views) AS correlation
    FROM series AS own JOIN series AS other USING (view_date)
    WHERE own.projectcode <> other.projectcode OR own.pagename <> other.pagename
    GROUP BY ALL
)
SELECT *, row_number() OVER best::INTEGER AS partner_rank
FROM pairs
WHERE round(correlation, 6) >= 0.5
WINDOW best AS (
    PARTITION BY projectcode, pagename
    ORDER BY round(correlation, 6) DESC, other_projectcode, other_pagename
)
QUALIFY partner_rank <= 5

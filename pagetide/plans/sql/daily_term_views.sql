SELECT view_date, term, sum(pageviews)::BIGINT AS pageviews, count(*) AS pages
FROM daily_totals JOIN title_terms USING (pagename)
GROUP BY ALL

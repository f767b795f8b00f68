SELECT
    projectcode,
    pagename,
    count(*) AS spellings,
    sum(views)::BIGINT AS pageviews,
    first(raw ORDER BY views DESC, raw) AS top_spelling,
    max(views)::BIGINT AS top_spelling_pageviews
FROM (SELECT projectcode, pagename, raw, sum(pageviews) AS views FROM cleaned_counts GROUP BY ALL)
GROUP BY ALL
HAVING spellings > 1

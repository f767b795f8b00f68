-- A title as the text before and after one of its characters (width 1) or gaps (width 0).
WITH titles AS (
    SELECT projectcode, page_title, NULL AS page_id, pageviews
    FROM match_titles_to_dump
    WHERE page_id IS NULL AND page_title <> ''
    UNION ALL
    SELECT projectcode, page_title, page_id, NULL FROM page_dump
),
cuts AS (
    SELECT *, left(page_title, place) AS before, substr(page_title, place + width + 1) AS after
    FROM (
        SELECT *, unnest(range(length(page_title) + 1 - width)) AS place
        FROM (SELECT *, unnest([0, 1]) AS width FROM titles)
    )
)
SELECT
    projectcode,
    miss.page_title AS requested_title,
    miss.pageviews,
    count(DISTINCT page.page_id) AS candidates,
    max(page.page_id) AS page_id,
    arg_max(page.page_title, page.page_id) AS page_title
FROM cuts AS miss JOIN cuts AS page USING (projectcode, before, after)
WHERE miss.page_id IS NULL AND page.page_id IS NOT NULL
GROUP BY ALL

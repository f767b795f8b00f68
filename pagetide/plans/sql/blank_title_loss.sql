WITH losses AS (
    SELECT
        projectcode,
        script,
        sum(pageviews)::BIGINT AS pageviews,
        sum(if(pagename = '', pageviews, 0))::BIGINT AS blank_pageviews,
        count(DISTINCT raw) FILTER (pagename = '') AS blank_spellings
    FROM cleaned_counts LEFT JOIN project_codes USING (projectcode)
    GROUP BY ALL
)
SELECT *, blank_pageviews / nullif(pageviews, 0) AS blank_share FROM losses

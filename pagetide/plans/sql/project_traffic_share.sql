WITH traffic AS (
    SELECT
        view_date, projectcode, lang, site_family,
        count(DISTINCT pagename) AS pages,
        sum(pageviews)::BIGINT AS pageviews,
        sum(bytes)::BIGINT AS bytes_sent
    FROM cleaned_counts LEFT JOIN project_codes USING (projectcode)
    GROUP BY ALL
)
SELECT *, pageviews / nullif(sum(pageviews) OVER (PARTITION BY view_date), 0) AS share FROM traffic

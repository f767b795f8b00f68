WITH scores AS (
    SELECT pagename, count(*)::INTEGER AS matched_terms, sum(weight) AS score
    FROM title_weights
    WHERE term IN ('float', 'lantern', 'harbor')
    GROUP BY pagename
),
pages AS (
    SELECT projectcode, pagename, sum(pageviews)::BIGINT AS pageviews FROM cleaned_counts GROUP BY ALL
)
SELECT
    projectcode, pagename, matched_terms, score, pageviews,
    row_number() OVER best::INTEGER AS result_rank
FROM pages JOIN scores USING (pagename)
WINDOW best AS (ORDER BY round(score, 6) DESC, pageviews DESC, projectcode, pagename)
QUALIFY result_rank <= 200

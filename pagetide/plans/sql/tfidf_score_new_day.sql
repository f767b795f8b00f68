WITH marked AS (SELECT *, hour_start::DATE = max(hour_start::DATE) OVER () AS is_new FROM hourly_totals),
history AS (
    SELECT term, count(*) AS seen FROM marked JOIN title_terms USING (pagename) WHERE NOT is_new GROUP BY term
)
SELECT
    pagename,
    term,
    tf,
    coalesce(seen, 0) AS doc_freq,
    tf * ln(((SELECT count(*) FROM marked WHERE NOT is_new) + 1) / (doc_freq + 1)) AS weight
FROM title_terms LEFT JOIN history USING (term)
WHERE pagename IN (SELECT pagename FROM marked WHERE is_new)

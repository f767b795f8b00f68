WITH lines AS (
    SELECT view_date, projectcode, pagename, pageviews, bytes, 0 AS from_log FROM cleaned_counts
    UNION ALL
    SELECT hour_start::DATE, projectcode, cleaned, pageviews, bytes, pageviews
    FROM snapshot_counts JOIN cleaned_forms ON raw = pagename
    WHERE hour_start NOT IN (SELECT hour_start FROM collected_hours)
)
SELECT
    view_date, projectcode, pagename,
    sum(pageviews)::BIGINT AS pageviews, max(bytes) AS bytes, sum(from_log)::BIGINT AS log_pageviews
FROM lines
GROUP BY ALL

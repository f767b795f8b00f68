WITH daily AS (
    SELECT
        hour_start::DATE AS view_date, projectcode, cleaned AS pagename,
        max(bytes) AS bytes, sum(pageviews)::BIGINT AS pageviews
    FROM snapshot_counts JOIN cleaned_forms ON raw = pagename
    GROUP BY 1, 2, 3
)
SELECT *, dense_rank() OVER (PARTITION BY view_date ORDER BY pageviews DESC)::INTEGER AS day_rank
FROM daily
QUALIFY day_rank <= 200

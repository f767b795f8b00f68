WITH requests AS (
    SELECT DISTINCT ON (request_id) *, date_trunc('minute', requested_at) AS minute_start
    FROM dated_requests SEMI JOIN first_records USING (request_id, received_at)
),
totals AS (
    SELECT
        requested_at::DATE AS view_date, projectcode, cleaned AS pagename,
        count(*) - count(request_floods.client) AS pageviews,
        count(request_floods.client) AS flood_requests
    FROM requests
    JOIN cleaned_forms ON raw = requests.pagename
    LEFT JOIN request_floods USING (client, minute_start)
    GROUP BY ALL
)
SELECT *, dense_rank() OVER (PARTITION BY view_date ORDER BY pageviews DESC)::INTEGER AS day_rank
FROM totals
WHERE pageviews > 0
QUALIFY day_rank <= 200

WITH grid AS (
    SELECT hour_start, projectcode, pagename, coalesce(pageviews, 0)::HUGEINT AS views
    FROM (SELECT DISTINCT projectcode, pagename FROM hourly_totals WHERE pageviews >= 500)
    JOIN collected_hours ON true
    LEFT JOIN hourly_totals USING (hour_start, projectcode, pagename)
),
surroundings AS (
    SELECT
        hour_start, projectcode, pagename,
        quantile_disc(views, 0.5) OVER earlier AS kept, count(*) OVER earlier AS known_hours,
        map(list(hour_start) OVER nearby, list(views) OVER nearby) AS views_at
    FROM grid
    WINDOW page AS (PARTITION BY projectcode, pagename ORDER BY hour_start),
        earlier AS (page RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING),
        nearby AS (page RANGE BETWEEN INTERVAL 2 HOUR PRECEDING AND INTERVAL 2 HOUR FOLLOWING)
),
blips AS (
    SELECT DISTINCT hour_start, projectcode, pagename, kept::BIGINT AS kept
    FROM (
        SELECT
            *, hour_start + to_hours(unnest([0, -1, 0])) AS one,
            hour_start + to_hours(unnest([0, 0, 1])) AS other
        FROM surroundings
        WHERE known_hours >= 12
    )
    WHERE views_at[other + INTERVAL 1 HOUR] IS NOT NULL
        AND coalesce(views_at[one], 0) + if(one = other, 0, coalesce(views_at[other], 0)) >= 1000
        AND least(coalesce(views_at[one], 0), coalesce(views_at[other], 0)) >= greatest(
            1, 10 * kept, 10 * views_at[one - INTERVAL 1 HOUR], 10 * views_at[other + INTERVAL 1 HOUR]
        )
),
totals AS (
    SELECT
        date_trunc('month', hour_start)::DATE AS month_start, projectcode, pagename,
        sum(coalesce(kept, hourly_totals.pageviews))::BIGINT AS pageviews,
        coalesce(sum(hourly_totals.pageviews - kept), 0)::BIGINT AS blip_pageviews
    FROM hourly_totals LEFT JOIN blips USING (hour_start, projectcode, pagename)
    GROUP BY ALL
)
SELECT
    *, dense_rank() OVER (PARTITION BY month_start ORDER BY pageviews DESC)::INTEGER AS month_rank
FROM totals
QUALIFY month_rank <= 200

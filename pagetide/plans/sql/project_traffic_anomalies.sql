WITH centred AS (
    SELECT *, median(pageviews) OVER peers::DOUBLE AS typical
    FROM project_hour_grid
    WINDOW peers AS (PARTITION BY projectcode, hour(hour_start))
    QUALIFY count(*) OVER peers >= 7
)
SELECT
    *,
    median(abs(pageviews - typical)) OVER (PARTITION BY projectcode, hour(hour_start)) AS spread,
    if(pageviews > typical, 'surge', 'drop') AS direction
FROM centred
QUALIFY spread > 0 AND abs(pageviews - typical) > 5 * spread

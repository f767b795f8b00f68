-- Each day's collected hours, and those of the seven days before it.
SELECT view_date, hours, sum(hours) OVER week AS earlier_hours
FROM (SELECT view_date, count(*) AS hours FROM collected_hours GROUP BY view_date)
WINDOW week AS (
    ORDER BY view_date RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
)
QUALIFY earlier_hours > 0

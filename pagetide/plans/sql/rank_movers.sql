WITH previous AS (
    SELECT view_date + 1 AS view_date, projectcode, pagename, day_rank AS previous_rank FROM daily_lists
)
SELECT
    view_date, projectcode, pagename, day_rank, previous_rank,
    CASE
        WHEN previous_rank IS NULL THEN 'entered'
        WHEN day_rank IS NULL THEN 'left'
        WHEN day_rank < previous_rank THEN 'up'
        WHEN day_rank > previous_rank THEN 'down'
        ELSE 'same'
    END AS movement,
    previous_rank - day_rank AS places_gained
FROM daily_lists FULL JOIN previous USING (view_date, projectcode, pagename)
WHERE view_date IN (SELECT view_date FROM daily_lists INTERSECT SELECT view_date FROM previous)

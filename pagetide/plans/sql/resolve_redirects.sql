WITH RECURSIVE reached (page_id, projectcode, target_id) AS (
    SELECT * FROM redirect_steps
    UNION
    SELECT reached.page_id, reached.projectcode, step.target_id
    FROM reached JOIN redirect_steps AS step ON step.page_id = reached.target_id
),
ends AS (
    SELECT
        page_id,
        projectcode,
        bool_or(target_id IS NULL) AS broken,
        max(target_id) FILTER (target_id NOT IN (SELECT page_id FROM redirect_steps)) AS final_page_id,
        count(*)::INTEGER AS steps
    FROM reached
    GROUP BY page_id, projectcode
)
SELECT
    page_id,
    projectcode,
    CASE WHEN broken THEN 'broken' WHEN final_page_id IS NULL THEN 'loop' ELSE 'resolved' END AS status,
    final_page_id,
    if(status = 'resolved', steps, NULL) AS hops
FROM ends

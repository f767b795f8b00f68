WITH RECURSIVE edges (one, other) AS (
    SELECT page_id, target_id FROM redirect_steps WHERE target_id IS NOT NULL
    UNION
    SELECT page_id, min(page_id) OVER (PARTITION BY projectcode, cleaned)
    FROM page_dump JOIN cleaned_forms ON raw = page_title
    WHERE cleaned <> ''
),
links (one, other) AS (SELECT one, other FROM edges UNION SELECT other, one FROM edges),
labels (page_id, label) AS (
    SELECT page_id, page_id FROM page_dump
    UNION
    SELECT other, label FROM labels JOIN links ON one = page_id WHERE label < other
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (
    SELECT page_id, projectcode, min(label) AS group_id
    FROM labels JOIN page_dump USING (page_id)
    GROUP BY ALL
)

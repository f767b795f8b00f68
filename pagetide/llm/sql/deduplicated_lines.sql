WITH
lines AS (
    SELECT doc_id, unnest(list) AS line, generate_subscripts(list, 1) AS place
    FROM (SELECT doc_id, string_split(text, chr(10)) AS list FROM documents)
),
triples AS (
    SELECT doc_id, place, lead(place, 2) OVER onward AS last_place,
           [line, lead(line) OVER onward, lead(line, 2) OVER onward] AS content
    FROM lines
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY last_place IS NOT NULL
),
covered AS (
    SELECT DISTINCT doc_id, unnest(range(place, last_place + 1)) AS place, true AS goes
    FROM (
        SELECT * FROM triples
        QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1
    )
),
remaining AS (
    SELECT doc_id, count(*) AS n_lines, count(goes) AS n_removed,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (goes IS NULL), '') AS rest
    FROM lines LEFT JOIN covered USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, rest AS text, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN remaining USING (doc_id)

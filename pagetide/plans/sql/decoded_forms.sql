WITH attempted AS (
    SELECT raw, try(decode(unhex(coalesce(array_to_string(
        [if(length(piece) = 3, piece[2:3], hex(piece)) FOR piece IN pieces], ''
    ), '')))) AS text
    FROM written_titles
)
SELECT raw, coalesce(text, raw) AS page_title, text IS NOT NULL AS is_valid FROM attempted

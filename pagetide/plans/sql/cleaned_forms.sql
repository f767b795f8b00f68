WITH unescaped AS (
    SELECT raw, coalesce(array_to_string(
        [if(length(piece) = 3, chr(('0x' || piece[2:3])::INTEGER), piece) FOR piece IN pieces], ''
    ), '') AS text
    FROM written_titles
),
blanked AS (
    SELECT
        raw,
        regexp_replace(replace(replace(text, '_', ' '), '  ', ' '), '[^A-Za-z0-9]', ' ', 'g') AS text
    FROM unescaped
)
SELECT raw, trim(replace(lower(text), '  ', ' ')) AS cleaned FROM blanked

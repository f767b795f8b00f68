-- Every title in any table, cut into escapes and single characters.
SELECT raw, regexp_extract_all(replace(raw, '+', ' '), '(?s)%[0-9A-Fa-f]{2}|.') AS pieces
FROM (
    SELECT pagename AS raw FROM parse_count_lines
    UNION SELECT pagename FROM extract_page_requests
    UNION SELECT page_title FROM page_dump
)

SELECT pagename, unnest(words) AS word, generate_subscripts(words, 1) AS position
FROM (
    SELECT DISTINCT pagename, [w FOR w IN string_split(pagename, ' ') IF length(w) > 1] AS words
    FROM clean_titles
)

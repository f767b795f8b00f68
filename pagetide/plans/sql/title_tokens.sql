WITH stems AS (SELECT * FROM title_words JOIN stem_vocabulary USING (word))
SELECT
    pagename,
    coalesce(list(stem ORDER BY position) FILTER (stem IS NOT NULL), []) AS raw_tokens,
    coalesce(list(stem ORDER BY position) FILTER (stem NOT IN (FROM stop_words)), []) AS tokens
FROM (SELECT DISTINCT pagename FROM clean_titles) LEFT JOIN stems USING (pagename)
GROUP BY pagename

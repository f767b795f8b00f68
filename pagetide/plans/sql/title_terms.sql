SELECT pagename, term, count(*)::INTEGER AS tf
FROM (SELECT pagename, unnest(tokens) AS term FROM title_tokens)
GROUP BY ALL

WITH counted AS (
    SELECT term, count(*) AS doc_freq, (SELECT count(*) FROM hourly_totals) AS doc_count
    FROM hourly_totals JOIN title_terms USING (pagename)
    GROUP BY term
)
SELECT *, ln((doc_count + 1) / (doc_freq + 1)) AS idf FROM counted

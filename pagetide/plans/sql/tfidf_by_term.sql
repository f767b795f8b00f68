SELECT hour_start, projectcode, pagename, term, tf, weight
FROM hourly_totals JOIN title_weights USING (pagename)

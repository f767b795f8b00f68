SELECT pagename, term, tf, tf * idf AS weight
FROM title_terms JOIN term_document_frequency USING (term)

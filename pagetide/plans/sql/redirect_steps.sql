SELECT source.page_id, source.projectcode, target.page_id AS target_id
FROM page_dump AS source
JOIN page_redirects USING (page_id)
LEFT JOIN current_pages AS target
    ON target.projectcode = source.projectcode AND target.page_title = target_title

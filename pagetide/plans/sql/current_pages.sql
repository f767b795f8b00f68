SELECT DISTINCT ON (projectcode, page_title) * FROM page_dump ORDER BY page_id DESC

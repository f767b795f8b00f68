SELECT file_path, hour_start, projectcode, pagename, pageviews, bytes
FROM checked_lines
WHERE reason IS NULL

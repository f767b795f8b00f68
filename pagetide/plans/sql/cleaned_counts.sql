SELECT
    file_path, delivered_at, hour_start, hour_start::DATE AS view_date,
    projectcode, raw, cleaned AS pagename, pageviews, bytes
FROM checked_lines JOIN cleaned_forms ON raw = pagename
WHERE reason IS NULL

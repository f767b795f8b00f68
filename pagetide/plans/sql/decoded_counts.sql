SELECT
    hour_start, date_trunc('month', hour_start)::DATE AS month_start,
    projectcode, raw, page_title, pageviews, bytes
FROM parse_count_lines JOIN decoded_forms ON raw = pagename

SELECT
    file_path,
    count(*) AS line_count,
    count(*) - count(reason) AS accepted_lines,
    count(reason) AS rejected_lines,
    count(*) - count(DISTINCT line) AS repeated_lines,
    sum(if(reason IS NULL, pageviews, 0))::BIGINT AS pageviews,
    count(reason) = 0 AS passes_strict
FROM checked_lines
GROUP BY file_path

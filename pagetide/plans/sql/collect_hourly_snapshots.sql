SELECT
    strftime(hour_start, 'pagecounts-%Y%m%d-%H0000.gz') AS file_name,
    projectcode, pagename, pageviews, bytes,
    concat_ws(' ', projectcode, pagename, pageviews, bytes) AS line
FROM snapshot_counts

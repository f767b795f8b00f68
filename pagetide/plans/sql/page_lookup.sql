SELECT *, hour_start = min(hour_start) OVER () AS is_first
FROM hourly_totals
WHERE projectcode = 'qal' AND pagename = 'first lanterns of the floating harbor'

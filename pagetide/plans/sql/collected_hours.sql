SELECT DISTINCT hour_start, hour_start::DATE AS view_date FROM parse_count_lines

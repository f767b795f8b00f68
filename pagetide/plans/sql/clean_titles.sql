SELECT raw AS raw_pagename, cleaned AS pagename
FROM cleaned_forms
WHERE raw IN (SELECT pagename FROM parse_count_lines)

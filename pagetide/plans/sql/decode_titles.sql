SELECT raw AS raw_pagename, page_title, is_valid
FROM decoded_forms
WHERE raw IN (SELECT pagename FROM parse_count_lines)

SELECT file_path, line, reason FROM checked_lines WHERE reason IS NOT NULL

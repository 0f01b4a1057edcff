SELECT file_name, line_no, reason, bad_column, line_text FROM {{judged_lines}} WHERE reason IS NOT NULL
